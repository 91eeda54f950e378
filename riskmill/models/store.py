"""The model store.

models/<folder>/    one model's artifacts: card.json, inputs.json and trees.json
deployments/        each run's promotion decision, partitioned by run month; determines which model is live
promotion_log/      each model deployment, partitioned by run month
registry/           one row per version, in numbered revisions, each tagged with its run month
"""

import json
import logging
from collections.abc import Sequence
from dataclasses import asdict
from datetime import date

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskmill.functions.dates import parse_date_tag
from riskmill.models.inputs import ModelInput
from riskmill.models.model import Model, TreeNode
from riskmill.operators.cards import DEPLOYED_FOLDER, is_complete_json, parse_cards
from riskmill.operators.governance import REGISTRY_SCHEMA, LiveModel
from riskmill.runtime import (
    MAX_DISTINCT_DATES,
    collect_bounded,
    create_empty_df,
    create_local_df,
)
from riskmill.settings import TrainingSettings
from riskmill.sources.files import Folder
from riskmill.sources.tables import Layer

logger = logging.getLogger(__name__)


class IncompleteModelError(LookupError):
    """A model's card, inputs or trees are missing or unreadable."""


def parse_valid_cards(
    raw_cards: DataFrame, max_rows: int = TrainingSettings.max_model_rows
) -> DataFrame:
    """Parse model cards from a DataFrame of ``folder, card_json``, skipping corrupt cards with a warning."""
    corrupt = raw_cards.filter(~is_complete_json(F.col("card_json"))).select("folder")
    for row in collect_bounded(corrupt, max_rows, "corrupt model cards"):
        logger.warning(
            "Skipping the model card of %s: it is not a complete JSON object.",
            row.folder,
        )
    return parse_cards(raw_cards)


class ModelStore:
    """Stores model artifacts, deployment history and the registry under one root folder."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        max_rows: int = TrainingSettings.max_model_rows,
    ):
        self.spark = spark
        self._max_rows = max_rows
        self._folder = Folder(spark, path)
        self.deployments = Layer(spark, path).table("deployments", "run_month")
        self.promotion_log = Layer(spark, path).table("promotion_log", "run_month")

    def save(self, folder: str, model: Model, card: dict | None = None) -> None:
        """Save a model, overwriting any existing model in the folder.

        The card is truncated first and written last, so a partially written model is never loaded.
        """
        self._folder.write_text(f"models/{folder}/card.json", "")
        self.save_inputs(folder, model.inputs)
        self._folder.write_text(
            f"models/{folder}/trees.json", json.dumps(list(map(asdict, model.nodes)))
        )
        card = {"model_version": model.version, **(card or {})}
        self._folder.write_text(
            f"models/{folder}/card.json", json.dumps(card, indent=2)
        )

    def save_inputs(self, folder: str, inputs: Sequence[ModelInput]) -> None:
        """Save only the fitted preprocessing, including scaling parameters."""
        self._folder.write_text(
            f"models/{folder}/inputs.json", json.dumps(list(map(asdict, inputs)))
        )

    def load(self, folder: str) -> Model:
        """Load a model using only its folder's artifacts. A candidate's version defaults to the folder name."""
        version = self._required_part(folder, "card").get("model_version")
        if version is None and folder != DEPLOYED_FOLDER:
            version = folder
        return _build_model(
            version,
            self._required_part(folder, "inputs"),
            self._required_part(folder, "trees"),
        )

    def load_inputs(self, folder: str) -> list[ModelInput]:
        """Load only the fitted preprocessing from a model folder."""
        return [ModelInput(**row) for row in self._required_part(folder, "inputs")]

    def dated_candidates(self) -> dict[str, tuple[date, Model]]:
        """Return the date and model of each date-tagged folder that has inputs and trees. The card is optional."""
        folders = create_local_df(
            self.spark, zip(self._folders_with_trees()), "folder string"
        )
        dates_by_folder = dict(
            folders.withColumn("day", parse_date_tag(F.col("folder")))
            .dropna()
            .collect()
        )
        inputs, trees = (
            self._read_parts(list(dates_by_folder), artifact)
            for artifact in ("inputs", "trees")
        )
        return {
            folder: (day, _build_model(folder, inputs[folder], trees[folder]))
            for folder, day in dates_by_folder.items()
            if inputs.get(folder) and trees.get(folder)
        }

    def documents(self) -> DataFrame:
        """Return the ``folder`` and raw ``card_json`` of every model."""
        if not self._folder.matching("models/*/card.json"):
            return create_empty_df(self.spark, "folder string, card_json string")
        files = self.spark.read.text(
            f"{self._folder.path}/models",
            wholetext=True,
            pathGlobFilter="card.json",
            recursiveFileLookup=True,
        )
        folder_in_uri = "element_at(split(_metadata.file_path, '/'), -2)"
        return files.selectExpr(
            f"url_decode(replace({folder_in_uri}, '+', '%2B')) as folder",
            "value as card_json",
        )

    def cards(self) -> DataFrame:
        """Return the parsed model cards, skipping corrupt cards with a warning."""
        return parse_valid_cards(self.documents(), self._max_rows)

    def training_end(self, folder: str) -> date | None:
        """Return the last month of a model's training window, or None if its card does not record it."""
        card = (
            parse_cards(self.documents().filter(F.col("folder") == folder))
            .select("window_end")
            .first()
        )
        return card and card.window_end

    def live_models(self, as_of_dates: Sequence[date]) -> dict[date, LiveModel]:
        """Return the live model as of each date, based on the latest promotion run on or before that date."""
        decisions = []
        if self.deployments.exists():
            deployments = self.deployments.read().select(
                "run_month", "deployed_folder", "oot_auc"
            )
            decisions = sorted(
                collect_bounded(deployments, MAX_DISTINCT_DATES, "promotion runs"),
                reverse=True,
            )
        return {
            as_of: next(
                (
                    LiveModel(folder, auc)
                    for month, folder, auc in decisions
                    if month <= as_of
                ),
                LiveModel(),
            )
            for as_of in as_of_dates
        }

    def months_by_live_folder(self, months: Sequence[date]) -> dict[str, list[date]]:
        """Group months by live model folder, defaulting to ``deployed_model`` before the first promotion."""
        groups: dict[str, list[date]] = {}
        for month, live_model in self.live_models(months).items():
            groups.setdefault(live_model.folder or DEPLOYED_FOLDER, []).append(month)
        return groups

    def current_folder(self) -> str:
        """Return the folder of the live model as of the latest promotion run."""
        (folder,) = self.months_by_live_folder([date.max])
        return folder

    def registry(self, as_of: date = date.max) -> DataFrame:
        """Return the latest readable revision from a run up to ``as_of``, falling back to the initial registry."""
        for _, revision in sorted(
            (entry for entry in self._revisions() if entry[0] <= as_of), reverse=True
        ):
            if _is_readable(registry := self._revision(revision)):
                return registry
            logger.warning(
                "Passing over revision %d of the registry: it cannot be read.", revision
            )
        return self._first_registry()

    def registry_by_run(self) -> dict[date, DataFrame]:
        """Return the latest registry revision for each run month."""
        latest = dict(sorted(self._revisions()))
        return {
            run_month: self._revision(revision)
            for run_month, revision in latest.items()
        }

    def save_registry(self, registry: DataFrame, run_month: date | None = None) -> None:
        """Save a new revision, by default for the latest run. Older revisions are kept, so a failure loses no data."""
        months, revisions = zip((date.min, 0), *self._revisions())
        revision = max(revisions) + 1
        registry.write.mode("overwrite").parquet(
            f"{self._folder.path}/registry/{revision}"
        )
        self._folder.write_text(
            f"registry/{revision}/_COMPLETE_{run_month or max(months)}", ""
        )

    def _revision(self, revision: int) -> DataFrame:
        return self.spark.read.schema(REGISTRY_SCHEMA).parquet(
            f"{self._folder.path}/registry/{revision}"
        )

    def _revisions(self) -> list[tuple[date, int]]:
        markers = [
            path.split("/")[-2:]
            for path in self._folder.matching("registry/*/_COMPLETE*")
        ]
        return [
            (date.fromisoformat(name[len("_COMPLETE_") :] or str(date.min)), int(rev))
            for rev, name in markers
        ]

    def _folders_with_trees(self) -> set[str]:
        return {
            path.split("/")[-2] for path in self._folder.matching("models/*/trees.json")
        }

    def _first_registry(self) -> DataFrame:
        return create_empty_df(self.spark, REGISTRY_SCHEMA)

    def _required_part(self, folder: str, artifact: str) -> dict | list:
        if content := self._read_parts([folder], artifact).get(folder):
            return content
        raise IncompleteModelError(f"The model {folder} has no readable {artifact}.")

    def _read_parts(
        self, folders: Sequence[str], artifact: str
    ) -> dict[str, dict | list]:
        parsed = {
            folder: _parse_json(
                self._folder.read_text(f"models/{folder}/{artifact}.json")
            )
            for folder in folders
        }
        return {folder: content for folder, content in parsed.items() if content}


class ImportedModelStore(ModelStore):
    """A model store seeded from exported tables. Anything saved under ``path`` takes precedence.

    ``model_cards`` holds all cards, ``model_inputs`` and ``model_trees`` the deployed model, ``candidate_inputs`` and
    ``candidate_trees`` the candidates by folder, and ``model_registry`` a snapshot of the registry.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        export_layer: Layer,
        max_rows: int = TrainingSettings.max_model_rows,
    ):
        super().__init__(spark, path, max_rows)
        self._exported = export_layer

    def documents(self) -> DataFrame:
        saved = super().documents()
        return (
            self._exported.table("model_cards")
            .read()
            .join(saved, "folder", "left_anti")
            .unionByName(saved)
        )

    def _first_registry(self) -> DataFrame:
        registry = self._exported.table("model_registry")
        return registry.read() if registry.exists() else super()._first_registry()

    def _folders_with_trees(self) -> set[str]:
        table = self._exported.table("candidate_trees")
        exported_rows = (
            self._collected(table.read().select("folder").distinct(), 1)
            if table.exists()
            else []
        )
        return super()._folders_with_trees() | {row["folder"] for row in exported_rows}

    def _read_parts(
        self, folders: Sequence[str], artifact: str
    ) -> dict[str, dict | list]:
        found = super()._read_parts(folders, artifact)
        missing = set(folders) - set(found)
        if artifact == "card":
            return found | {
                row["folder"]: _parse_json(row["card_json"])
                for row in self._rows("model_cards", missing)
            }
        deployed = missing & {DEPLOYED_FOLDER}
        candidates = missing - {DEPLOYED_FOLDER}
        for row in [
            *self._rows(f"model_{artifact}", deployed),
            *self._rows(f"candidate_{artifact}", candidates),
        ]:
            if "scale_mean" in row:
                row |= {
                    "center": row.pop("scale_mean") or 0.0,
                    "spread": row.pop("scale_sd") or 1.0,
                }
            found.setdefault(row.pop("folder"), []).append(row)
        return found

    def _rows(self, table_name: str, folders: set[str]) -> list[dict]:
        """Collect exported rows for ``folders``. A table with no ``folder`` column belongs to the deployed model."""
        if not (folders and (table := self._exported.table(table_name)).exists()):
            return []
        df = table.read().drop("node_id")
        df = (
            df
            if "folder" in df.columns
            else df.withColumn("folder", F.lit(DEPLOYED_FOLDER))
        )
        return self._collected(df.filter(F.col("folder").isin(folders)), len(folders))

    def _collected(self, df: DataFrame, num_models: int) -> list[dict]:
        return [
            row.asDict()
            for row in collect_bounded(
                df, num_models * self._max_rows, "model rows (max_model_rows)"
            )
        ]


def _build_model(
    version: str | None, inputs: Sequence[dict], nodes: Sequence[dict]
) -> Model:
    return Model(
        version,
        [ModelInput(**row) for row in inputs],
        [TreeNode(**row) for row in nodes],
    )


def _is_readable(df: DataFrame) -> bool:
    try:
        df.write.format("noop").mode("append").save()
    except Py4JJavaError as error:
        if "FAILED_READ_FILE" not in str(error):
            raise
        return False
    return True


def _parse_json(text: str | None) -> dict | list | None:
    try:
        return json.loads(text or "")
    except json.JSONDecodeError:
        return None
