"""Fetch the payloads of landed files after they have been selected by name."""

from pyspark.sql import DataFrame

from feedmill.operators.lookup import prefilter_by_key


def with_payloads(listing: DataFrame, files: DataFrame) -> DataFrame:
    """Add the `payload` of each file in `listing`, shuffling the bytes of `files` exactly once.

    Parsing a file costs far more than shuffling it, so payloads are repartitioned by `file_id` even
    when `listing` is small enough to broadcast. This also avoids skew from one oversized folder.
    """
    return listing.join(
        files.select("file_id", "payload").repartition("file_id"), "file_id"
    )


def filter_by_market_folders(files: DataFrame, markets: DataFrame) -> DataFrame:
    """Prefilter `files` by the live and dark folders of `markets` (see `prefilter_by_key`)."""
    return prefilter_by_key(
        files, markets.selectExpr("explode(array(live_folder, dark_folder)) AS folder")
    )
