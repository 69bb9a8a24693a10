"""Streaming job that emits alerts for good deals."""

from pyspark.sql import DataFrame

from fairrent.operators.deals import is_deal
from fairrent.sources.workspace import SCORED_TYPES, Workspace
from fairrent.streaming.base import FileStream, deduplicate_stream

# The first column determines which row is kept when an (id, price) repeats within a micro-batch.
DEAL_ALERT_COLUMNS = (
    "ingest_seq",
    "batch_date",
    "id",
    "station",
    "price",
    "price_preds",
    "price_diff",
)


class DealAlerts(FileStream):
    """Appends an alert the first time a listing qualifies as a deal at a given rent.

    Alerted (id, price) pairs are kept in Spark's state store, so earlier alerts are never reread.
    """

    name = "deal_alerts"
    table = "listings"
    output_mode = "update"

    def __init__(self, workspace: Workspace, landing: str):
        super().__init__(workspace, landing)
        column_types = {name: SCORED_TYPES[name] for name in DEAL_ALERT_COLUMNS}
        self._alerts = self._by_instalment("alerts", column_types)

    def transform(self, stream_df: DataFrame) -> DataFrame:
        deals_df = self.workspace.live_scorer()(stream_df).where(is_deal())
        return deduplicate_stream(deals_df.select(*DEAL_ALERT_COLUMNS), ["id", "price"])

    def store(self, batch_df: DataFrame, instalment: int) -> None:
        self._alerts.put(instalment, batch_df)

    def read(self) -> DataFrame:
        return self._alerts.read()
