"""Jobs from raw tables to results.

Each public function takes ``(spark, data_dir)`` where ``data_dir`` holds the Parquet
tables (``tweets``, ``lexicon_terms``, ``lexicon_modifiers``, ``function_words``,
``export_files``) and returns a DataFrame.  Some jobs also write tables (models,
reports, upsert targets) under the session's checkpoint folder or a folder they are given.
"""
