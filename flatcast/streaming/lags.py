"""Each town's newest monthly mean prices, kept up to date while sales arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from flatcast.functions import features as fx
from flatcast.operators import cleaning
from flatcast.operators import panel as pn
from flatcast.sources import sinks


def follow_town_lags(batches: DataFrame, path: str, checkpoint: str, interval: str = "10 minutes", available_now: bool = False) -> StreamingQuery:
    """Keep the table at ``path`` at the lags of all sales that have arrived so far.

    batches: a stream of raw sales, as text.  The state is one sum and count per town and month, added up in
    each task before the shuffle, so it is as small as the monthly panel and a busy town is no hot key.  A
    late sale changes its own month, however old.  Each batch with sales writes a new version of the table;
    a repeated batch writes the same rows again.
    """
    sales = cleaning.clean_sales(batches)
    months = sales.groupBy(fx.month_start("month").alias("year_month"), "town").agg(F.avg("resale_price").alias("resale_price"))

    def write(panel: DataFrame, _: int) -> None:
        sinks.write_parquet(pn.latest_lags(panel), path)

    trigger = {"availableNow": True} if available_now else {"processingTime": interval}
    return months.writeStream.outputMode("complete").foreachBatch(write).option("checkpointLocation", checkpoint).trigger(**trigger).start()
