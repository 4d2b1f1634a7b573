"""Table operators: ``DataFrame -> DataFrame`` steps of the text-mining jobs."""
