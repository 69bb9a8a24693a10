"""Streaming job that ingests feed pages as they arrive."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fairrent.operators.history import batch_dates
from fairrent.operators.rows import union_by_name
from fairrent.runtime import broadcast_if_small, materialize, run_concurrently
from fairrent.schema import LISTING_TYPES, TABLE_TYPES, UNDECLARED
from fairrent.sources import feed
from fairrent.sources.stores import PartitionedStore
from fairrent.sources.workspace import Workspace
from fairrent.streaming.base import TableStream

_PAGE_TYPES = {"pull_id": "bigint", "page_no": "int", "batch_date": "date"}
_PENDING_PAGE_TYPES = _PAGE_TYPES | {"size": "int", "instalment": "bigint"}
_BUFFERED_PAGE_TYPES = TABLE_TYPES["listing_pages"] | {"instalment": "bigint"}
_COMPLETED_PULL_TYPES = {"pull_id": "bigint", "batch_date": "date"}
EMITTED_LISTING_TYPES = (
    _PAGE_TYPES | {"pos": "int"} | LISTING_TYPES | {UNDECLARED: "string"}
)


class PageIngest(TableStream):
    """Emits a pull's listings in the micro-batch that completes the pull.

    Pages may arrive out of order, late or more than once. Page sizes and bodies are buffered while
    their pull is incomplete. For a completed or failed pull, only the id is kept, partitioned by
    its pages' dates, so that late duplicates are ignored. All of this is stored in tables rather
    than per-pull streaming state, so a pull of any size is distributed across the cluster.
    """

    name = "page_ingest"
    table = "listing_pages"

    def __init__(
        self, workspace: Workspace, landing: str, paging: feed.Paging = feed.Paging()
    ):
        super().__init__(workspace, landing)
        self._paging = paging

    def update(self, batch_df: DataFrame, instalment: int) -> None:
        batch_id_col = F.lit(instalment).cast("bigint")
        finished_pulls = (
            self._finished().read(batch_date=batch_dates(batch_df)).select("pull_id")
        )
        pages = batch_df.join(
            broadcast_if_small(finished_pulls), "pull_id", "left_anti"
        )
        new_page_sizes = feed.compute_page_sizes(pages).withColumn(
            "instalment", batch_id_col
        )
        page_sizes = union_by_name(
            new_page_sizes, self._versioned("waiting").read(_PENDING_PAGE_TYPES)
        )
        # Each checked page keeps the id of the micro-batch it first arrived in, which has its body.
        checked_pages = feed.check_pages(materialize(page_sizes), self._paging)
        is_pending = F.col("outcome") == feed.ABSENT_PAGE

        accepted_pages = feed.filter_accepted_pages(checked_pages)
        buffered_pages = (
            self._held()
            .read(instalment=_collect_micro_batch_ids(accepted_pages))
            .drop("instalment")
        )
        listing_store = self._by_instalment(
            "listings", EMITTED_LISTING_TYPES, "batch_date"
        )
        run_concurrently(
            self.spark,
            lambda: listing_store.put(
                instalment,
                feed.read_listings(
                    union_by_name(batch_df, buffered_pages), accepted_pages
                ),
            ),
            lambda: self._hold(batch_df, checked_pages.where(is_pending), instalment),
            lambda: self._retire(checked_pages.where(~is_pending)),
        )

    def held_pages(self) -> DataFrame:
        """Read the buffered page bodies. A micro-batch's pages are evicted once none is pending."""
        return self._held().read()

    def read(self) -> DataFrame:
        return self._by_instalment("listings", EMITTED_LISTING_TYPES).read()

    def _held(self) -> PartitionedStore:
        return PartitionedStore(
            self._versioned("held_pages"), "instalment", _BUFFERED_PAGE_TYPES
        )

    def _finished(self) -> PartitionedStore:
        return self._by_date("finished_pulls", _COMPLETED_PULL_TYPES)

    def _hold(
        self, batch_df: DataFrame, pending_pages: DataFrame, instalment: int
    ) -> None:
        new_pages = feed.deduplicate_pages(
            batch_df, pending_pages.where(F.col("instalment") == instalment)
        )
        evicted_batch_ids = set(map(int, self._held().keys())) - set(
            _collect_micro_batch_ids(pending_pages)
        )
        self._held().replace(
            new_pages.select(*_BUFFERED_PAGE_TYPES), covering=evicted_batch_ids
        )
        self._versioned("waiting").publish(pending_pages.select(*_PENDING_PAGE_TYPES))

    def _retire(self, pages: DataFrame) -> None:
        finished_pulls = self._finished().read(batch_date=batch_dates(pages))
        self._finished().replace(
            union_by_name(
                pages.select(*_COMPLETED_PULL_TYPES), finished_pulls
            ).distinct()
        )


def _collect_micro_batch_ids(pages: DataFrame) -> list[int]:
    return pages.agg(F.collect_set("instalment")).first()[0]
