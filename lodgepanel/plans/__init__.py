"""End-to-end jobs. Each ``*_job`` function takes a SparkSession and the folder holding
the survey tables and returns a DataFrame; intermediate stage tables are written once
per application under the session's checkpoint folder (see ``lodgepanel.workspace``)."""
