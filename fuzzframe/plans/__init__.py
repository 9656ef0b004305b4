"""Named jobs: each takes ``(spark, base_dir)`` and returns a DataFrame.

``base_dir`` is the folder holding the export's Parquet tables
(``patient_files``, ``chart_rows``, ``csv_lines``, ``fuzzy_terms``, ``fuzzy_rules``).
"""
