"""The daily load from searches to gold tables, resumable from persisted state."""

from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass
from datetime import date
from functools import partial

from pyspark.sql import DataFrame

from hirescope import defaults
from hirescope.plans import stages
from hirescope.plans.stages import Summary
from hirescope.sources.files import HadoopFileSystem
from hirescope.sources.lake import Lake
from hirescope.sources.listing_service import ListingService


@dataclass(frozen=True)
class Workflow:
    """A single pipeline run over ``lake``. Each stage starts only after the previous one has succeeded.

    A completed stage saves its summary in ``runs/<run_id>/``. Restarting with the same ``run_id`` resumes at the
    first stage without a summary, and that stage skips the writes it has already committed.
    """

    lake: Lake
    run_id: str
    profile: Sequence[str] = defaults.PROFILE
    role: str = defaults.ROLE
    max_pages: int = defaults.MAX_PAGES
    fail_on_error: bool = False
    gold_together: bool = True

    def run(self, searches: DataFrame, service: ListingService) -> dict[str, Summary]:
        """Fetch pages, then load every ingest date they landed on, so a run that spans midnight loses no data."""
        fetch_stage = partial(
            stages.fetch_pages,
            self.lake,
            searches,
            service,
            self.max_pages,
            self.run_id,
        )
        fetch_summary = self._once("fetch", fetch_stage)
        return {
            "fetch": fetch_summary,
            **self.run_from_raw(map(date.fromisoformat, fetch_summary["ingest_dates"])),
        }

    def run_from_raw(self, ingest_dates: Iterable[date]) -> dict[str, Summary]:
        """Load the raw pages for ``ingest_dates`` into bronze, oldest first, then refresh silver and gold."""
        lake, run_id = self.lake, self.run_id
        bronze_summaries = {}
        for day in sorted(ingest_dates):
            bronze_summaries[f"bronze-{day}"] = self._once(
                f"bronze-{day}", partial(stages.load_bronze, lake, day, run_id)
            )
        silver_summary = self._once(
            "silver",
            partial(stages.load_silver, lake, run_id, fail_on_error=self.fail_on_error),
        )

        # Rows with a null id count as duplicates of each other, but are excluded from skill pairs.
        unique_ids = silver_summary["duplicates"] == max(
            silver_summary["missing_ids"] - 1, 0
        )
        options = {
            "profile": self.profile,
            "role": self.role,
            "unique_ids": unique_ids,
            "together": self.gold_together,
        }
        gold_summary = self._once(
            "gold", partial(stages.publish_gold, lake, run_id, **options)
        )
        return {**bronze_summaries, "silver": silver_summary, "gold": gold_summary}

    def _once(self, stage_name: str, run_stage: Callable[[], Summary]) -> Summary:
        fs = HadoopFileSystem(self.lake.spark)
        summary_path = f"{self.lake.root}/runs/{self.run_id}/{stage_name}.json"
        if not fs.exists(summary_path):
            fs.create_json(summary_path, run_stage())
        return fs.read_json(summary_path)
