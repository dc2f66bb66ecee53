"""Settlement files picked up as they land.

Each new file's lines are cleaned and matched to the orders (a static
table) and appended to the settlement fact through the file sink, whose
commit log makes every file's lines appear exactly once, also across a
restart. A re-delivered file under a new name is a new file, as in batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from courierlake.operators.settlements import FACT_COLUMNS, clean_settlements, match_settlements
from courierlake.schemas import SETTLEMENT_LINES_RAW
from courierlake.streaming.common import file_stream, run_to_end


def settlement_stream(stream: DataFrame, orders: DataFrame) -> DataFrame:
    """Stream-static join: the orders side is re-read per micro-batch."""
    return match_settlements(clean_settlements(stream), orders).select(*FACT_COLUMNS)


def run(
    spark: SparkSession, landing: str, orders: DataFrame, sink: str, checkpoint: str, files_per_batch: int | None = None
) -> None:
    stream = file_stream(spark, landing, SETTLEMENT_LINES_RAW, files_per_batch)
    q = (
        settlement_stream(stream, orders)
        .writeStream.format("parquet")
        .option("path", sink)
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
        .trigger(availableNow=True)
        .start()
    )
    run_to_end(q)
