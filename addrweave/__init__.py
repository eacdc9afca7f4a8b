"""addrweave: link dirty address records to a canonical address list on Apache Spark.

The package is organised as
- ``sources``: typed readers and writers (Parquet tables, CSV files, input order);
- ``functions``: column functions (address parsing, trigram similarity, phonetic keys, Indel ratio);
- ``operators``: DataFrame -> DataFrame building blocks (load, validate, match tiers, reports, profiles);
- ``plans``: named jobs over a folder of tables, one per report or load step;
- ``streaming``: Structured Streaming jobs (lookups, landings, request windows).
"""

__all__ = ["session"]
