"""Jobs: the quality ETL, the lake workflow and the ready-made reports."""
