"""Hyperparameter tuning that can resume after an interruption at any point."""

from __future__ import annotations

from collections.abc import Callable
from functools import cached_property
from itertools import product
from typing import Any

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from plumbline import housing
from plumbline.functions.hashing import fold_number
from plumbline.operators import tuning
from plumbline.operators.model import ELASTIC_NET
from plumbline.operators.moments import Moments
from plumbline.operators.preparation import Preparation
from plumbline.operators.summary import Summary
from plumbline.operators.training_set import FOLDS, TrainingSet
from plumbline.plans.inputs import TrainTestSplit
from plumbline.session import resolve_output_dir
from plumbline.sources import files
from plumbline.sources.model_store import save_model
from plumbline.sources.tables import create_small_df, write_table

Record = dict[str, Any]


class ResumableSearch:
    """Elastic net grid search that persists every stage and score to ``state_dir``.

    A stage is complete once its JSON record parses, so a partial write never counts as complete.
    All state is persisted, which lets a new instance resume where a previous one stopped.
    """

    def __init__(
        self,
        spark: SparkSession,
        data_dir: str,
        state_dir: str,
        param_grid: tuning.Grid = tuning.GRIDS[ELASTIC_NET],
    ) -> None:
        self.spark = spark
        self.data_dir = data_dir
        self.state_dir = state_dir
        self.settings = tuning.expand(param_grid)
        run_config = {"data_dir": data_dir, "settings": self.settings}
        if self._stage("task", lambda: run_config) != run_config:
            raise ValueError(f"{state_dir} holds a run on other data or another grid")

    def run(self, max_fits: int | None = None) -> list[tuple[tuning.FoldScore, bool]]:
        """Run pending fits, up to ``max_fits``. Once all are done, refit and save the best model.

        Returns every score so far, each with a flag for whether it was stored before this call.
        """
        fit_keys = list(product(range(1, len(self.settings) + 1), self._folds))
        saved_records = {
            key: self._read(_get_score_record_name(*key)) for key in fit_keys
        }
        scores = {
            key: tuning.FoldScore(**record)
            for key, record in saved_records.items()
            if record
        }
        for setting_id, fold in [key for key in fit_keys if key not in scores][
            :max_fits
        ]:
            params = self.settings[setting_id - 1]
            score = tuning.score_linear_fit(
                self._folds, ELASTIC_NET, setting_id, params, fold
            )
            self._write(_get_score_record_name(setting_id, fold), score._asdict())
            scores[setting_id, fold] = score
        if len(scores) == len(fit_keys):
            self._stage("refit", lambda: self._refit([scores[key] for key in fit_keys]))
        return [
            (score, saved_records[key] is not None)
            for key, score in sorted(scores.items())
        ]

    @cached_property
    def _split(self) -> TrainTestSplit:
        def write_split() -> Record:
            split = TrainTestSplit.read(self.spark, self.data_dir)
            return {
                "schema": write_table(
                    split.rows, self.state_dir, "split"
                ).schema.toDDL()
            }

        reader = self.spark.read.schema(self._stage("split", write_split)["schema"])
        return TrainTestSplit(reader.parquet(f"{self.state_dir}/split"))

    @cached_property
    def _prepared(self) -> tuple[Preparation, Summary]:
        def fit_preprocessing() -> Record:
            training_set = self._split.prepare()
            return {
                "preparation": training_set.preparation.to_record(),
                "labels": vars(training_set.labels),
            }

        record = self._stage("preparation", fit_preprocessing)
        return Preparation.from_record(record["preparation"]), Summary(
            **record["labels"]
        )

    @cached_property
    def _folds(self) -> dict[int, Moments]:
        preparation, label_stats = self._prepared

        def compute_fold_moments() -> Record:
            fold_expr = fold_number(housing.KEY, self._split.seed, FOLDS)
            train_df = self._split.train.withColumn("fold", fold_expr)
            fold_moments = TrainingSet(
                train_df, housing.LABEL, preparation, label_stats
            ).fold_moments
            return {
                str(fold): moments.matrix.tolist()
                for fold, moments in fold_moments.items()
            }

        record = self._stage("fold_moments", compute_fold_moments)
        return {
            int(fold): Moments(np.array(matrix), label_stats.mean)
            for fold, matrix in record.items()
        }

    def _refit(self, scores: list[tuning.FoldScore]) -> Record:
        search = tuning.Search(ELASTIC_NET, self.settings, scores)
        search = tuning.refit_linear(search, self._folds, self._prepared[0])
        run_info = save_model(
            self.spark, search.model, f"{self.state_dir}/models", search.cv_rmse
        )
        return {"setting": search.best, "folder": run_info.folder}

    def _stage(self, name: str, compute: Callable[[], Record]) -> Record:
        if (record := self._read(name)) is None:
            self._write(name, record := compute())
        return record

    def _read(self, name: str) -> Record | None:
        return files.try_read_json(self.spark, f"{self.state_dir}/{name}.json")

    def _write(self, name: str, record: Record) -> None:
        files.write_json(self.spark, f"{self.state_dir}/{name}.json", record)


def train_resume_after_stop(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    stop_after: int = 20,
) -> DataFrame:
    """Stop the search after ``stop_after`` fits, then resume it using only the persisted state."""
    state_dir = resolve_output_dir(spark, output_dir)
    ResumableSearch(spark, data_dir, state_dir).run(max_fits=stop_after)
    resumed_search = ResumableSearch(spark, data_dir, state_dir)
    records = []
    for score, reused in resumed_search.run():
        penalty_params = resumed_search.settings[score.setting - 1].values()
        records.append(
            (
                score.setting,
                score.fold,
                *penalty_params,
                score.n_valid,
                score.valid_rmse,
                reused,
            )
        )
    return create_small_df(
        spark,
        records,
        "setting int, fold int, alpha double, l1_ratio double, n_valid bigint, valid_rmse double, "
        "reused boolean",
    )


def _get_score_record_name(setting_id: int, fold: int) -> str:
    return f"scores/setting-{setting_id}-fold-{fold}"
