"""ETL pipelines that clean the raw text feed and load it into a star schema."""
