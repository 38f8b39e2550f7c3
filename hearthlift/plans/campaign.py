"""The whole chain from raw sources to forest scores, which can be stopped and started again at any point."""

import json
from collections.abc import Callable, Sequence
from dataclasses import asdict, dataclass, replace
from itertools import count

from pyspark.sql import DataFrame, SparkSession

from hearthlift.columns import CHANNELS, DEFAULT_SEED, ID_COLUMN
from hearthlift.execution import run_concurrently
from hearthlift.models.forest import Forest
from hearthlift.models.forest_fitting import ForestSettings
from hearthlift.models.propensity import TREATMENT
from hearthlift.operators.skew import spread_join
from hearthlift.plans import households, scoring
from hearthlift.plans.households import UNIVERSE_COLUMNS, VISIT_COLUMNS
from hearthlift.plans.reporting import JobResult, log
from hearthlift.sources import storage
from hearthlift.sources.layouts import EXPOSURE_FEED
from hearthlift.sources.tables import ExternalTable, read_table
from hearthlift.sources.text_files import Locations, read_lines

SETTINGS_FILE = "_settings.json"
COMPLETION_MARKER = "_finished.json"


@dataclass(frozen=True)
class TableNames:
    """The catalog names of the four tables that a campaign delivers, by the job that writes them."""

    universe: str = "universe"
    exposure: str = "exposure"
    propensity: str = "propensity_scores"
    surrogate: str = "surrogate_scores"

    @classmethod
    def with_prefix(cls, prefix: str) -> "TableNames":
        """The default names behind a prefix such as ``measurement.spring_``."""
        return cls(**{job: prefix + name for job, name in asdict(cls()).items()})


@dataclass(frozen=True)
class Campaign:
    """Where a campaign's inputs are, where its outputs go, and how its models are fitted.

    ``sources`` and ``visits`` are table names or Parquet paths. ``feeds`` is a root with one folder per channel, or a
    path pattern per channel. Each response split is exported as ``files_per_split`` CSV files.
    ``seed`` governs every random choice, the forest's included. If ``bucketed``, the universe and exposure
    tables are stored by id, so that the household rows are not shuffled again by the jobs that read them.
    """

    sources: Sequence[str]
    feeds: Locations
    visits: str
    output: str
    tables: TableNames = TableNames()
    treatment: str = TREATMENT
    forest: ForestSettings = ForestSettings()
    seed: int = DEFAULT_SEED
    bucketed: bool = False
    files_per_split: int = 1


@dataclass(frozen=True)
class CampaignResult:
    """Every modelable household with its flags and both scores, and the folder of each finished job."""

    rows: DataFrame
    folders: dict[str, str]


def run_campaign(spark: SparkSession, campaign: Campaign) -> CampaignResult:
    """Run the universe, exposure, response, propensity and surrogate jobs, skipping those already finished.

    Each try at a job writes to a new folder, ``<output>/<job>/attempt-<n>``, and ends by adding a note with its
    reports. Only a folder with that note counts. So nothing half-written is read, and nothing is replaced.
    """
    _check_inputs(spark, campaign)
    _record_or_verify_settings(spark, campaign)
    names, seed = campaign.tables, campaign.seed

    def table(job: str, folder: str) -> ExternalTable:
        bucketed = campaign.bucketed and job in ("universe", "exposure")
        return ExternalTable(getattr(names, job), f"{folder}/table", bucketed)

    def universe(folder: str) -> JobResult:
        return households.run_universe(
            spark, campaign.sources, table("universe", folder)
        )

    def exposure(folder: str) -> JobResult:
        return households.run_exposure(
            spark,
            names.universe,
            campaign.feeds,
            table("exposure", folder),
            f"{folder}/csv",
        )

    def response(folder: str) -> JobResult:
        options = {
            "seed": seed,
            "rows_path": f"{folder}/rows",
            "files_per_split": campaign.files_per_split,
        }
        return households.run_response(
            spark, names.exposure, campaign.visits, f"{folder}/csv", **options
        )

    def propensity(folder: str) -> JobResult:
        result = scoring.run_propensity(
            spark,
            names.exposure,
            table("propensity", folder),
            campaign.treatment,
            seed,
            f"{folder}/model",
        )
        result.rows.write.parquet(f"{folder}/rows")
        return result

    def surrogate(folder: str) -> JobResult:
        settings = replace(campaign.forest, seed=seed)
        return scoring.run_surrogate(
            spark,
            names.propensity,
            table("surrogate", folder),
            f"{folder}/model",
            settings,
        )

    folders: dict[str, str] = {}

    def finish(*jobs: Callable[[str], JobResult]) -> None:
        for job in jobs:
            name = job.__name__
            folders[name] = _run_job_if_needed(spark, f"{campaign.output}/{name}", job)
            if hasattr(names, name):
                table(name, folders[name]).register(spark)

    finish(universe, exposure)
    run_concurrently(
        spark, lambda: finish(response), lambda: finish(propensity, surrogate)
    )
    return CampaignResult(
        _build_scored_households(spark, campaign.treatment, folders), folders
    )


def _check_inputs(spark: SparkSession, campaign: Campaign) -> None:
    if campaign.treatment not in (*CHANNELS, "exposurestatus"):
        raise ValueError(f"{campaign.treatment} is not an exposure flag")
    if not campaign.sources:
        raise ValueError("A campaign needs at least one household source")
    for source in campaign.sources:
        read_table(spark, source, UNIVERSE_COLUMNS)
    read_table(spark, campaign.visits, VISIT_COLUMNS)
    if isinstance(campaign.feeds, str):
        _check_feed_root(spark, campaign.feeds)
    else:
        read_lines(spark.read, campaign.feeds, EXPOSURE_FEED)


def _check_feed_root(spark: SparkSession, root: str) -> None:
    if not storage.exists(spark, root):
        raise FileNotFoundError(f"There is no feed folder {root}")
    present = {
        folder.removeprefix("channel=") for folder in storage.list_folder(spark, root)
    }
    for channel in sorted(set(CHANNELS) - present):
        log.warning(
            "%s has no folder for %s, so that channel reached nobody", root, channel
        )


def _record_or_verify_settings(spark: SparkSession, campaign: Campaign) -> None:
    """Record the settings at the first start, so that a restart cannot mix in outputs made under other ones."""
    note = f"{campaign.output}/{SETTINGS_FILE}"
    settings = json.dumps(asdict(campaign), indent=2)
    if not storage.exists(spark, note):
        storage.write_text_atomic(spark, note, settings)
    elif storage.read_text_file(spark, note) != settings:
        raise ValueError(
            f"{campaign.output} holds a campaign with other settings; see {note}"
        )


def _run_job_if_needed(
    spark: SparkSession, root: str, job: Callable[[str], JobResult]
) -> str:
    """The folder of the job's finished attempt, after running a new one if there is none."""
    earlier = [f"{root}/{name}" for name in storage.list_folder(spark, root)]
    for folder in earlier:
        if storage.exists(spark, f"{folder}/{COMPLETION_MARKER}"):
            log.info("Keeping %s", folder)
            return folder
    attempts = (f"{root}/attempt-{number}" for number in count(1))
    folder = next(attempt for attempt in attempts if attempt not in earlier)
    log.info("Writing %s", folder)
    storage.write_text_atomic(
        spark,
        f"{folder}/{COMPLETION_MARKER}",
        json.dumps(job(folder).reports, indent=2),
    )
    return folder


def _build_scored_households(
    spark: SparkSession, treatment: str, folders: dict[str, str]
) -> DataFrame:
    outcomes = (
        spark.read.parquet(f"{folders['response']}/rows")
        .select(ID_COLUMN, "exposed", "response")
        .distinct()
    )
    scored = spread_join(
        spark.read.parquet(f"{folders['propensity']}/rows"), outcomes, ID_COLUMN
    )
    rows = scored.select(
        *UNIVERSE_COLUMNS, treatment, "exposed", "response", "split", "probability_1"
    )
    return Forest.load(spark, f"{folders['surrogate']}/model").score(rows)
