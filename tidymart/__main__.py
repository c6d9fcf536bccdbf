"""Command line: run the cleaning, normalization or whole flow over a folder of raw tables.

    python -m tidymart clean --data /data/raw-shop
    spark-submit --py-files tidymart.zip tidymart/__main__.py build --data s3a://bucket/raw-shop

The session comes from ``SparkSession.builder.getOrCreate()``, so cluster settings given to
``spark-submit`` apply; ``spark.checkpoint.dir`` should name a folder shared by all executors.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession

from tidymart.plans import build, cleaning, normalization

JOBS = {
    "clean": cleaning.clean_shop_tables_job,
    "normalize": normalization.normalize_shop_tables_job,
    "build": build.build_shop_model_job,
}


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="tidymart", description="Clean and normalize raw online-shop tables.")
    parser.add_argument("job", choices=sorted(JOBS), help="clean: cleaned layer; normalize: cleaned layer and model; build: both plus audits")
    parser.add_argument("--data", required=True, help="folder holding one Parquet table per name")
    parser.add_argument("--out", default=None, help="new output folder (default: a new folder under spark.checkpoint.dir)")
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName(f"tidymart-{args.job}").getOrCreate()
    JOBS[args.job](spark, args.data, args.out).show(100, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
