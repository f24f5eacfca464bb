"""Builds and reads warehouse models, with raw tables and built tables stored in separate locations."""

from __future__ import annotations

import logging
from collections.abc import Callable, Iterable, Mapping, Sequence
from concurrent.futures import Future, ThreadPoolExecutor, wait
from dataclasses import replace
from datetime import date, datetime

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from fareloom.defaults import AS_OF, Run
from fareloom.models.revenue import (
    PASSTHROUGH_COLUMNS,
    build_revenue_with_passthrough,
    extract_paid_trips,
)
from fareloom.models.staging import StagingSpec
from fareloom.plans.catalog import SHARED_JOIN_MODEL, MODELS, upstream
from fareloom.session import new_scratch_path
from fareloom.sources import landings, raw
from fareloom.sources.tables import StoredTable, find_tables

logger = logging.getLogger(__name__)


class Warehouse:
    """Stateless access to the warehouse tables for a single run. All state is read from storage.

    If `location` is omitted, tables are written to a new directory under the session's shared directory.
    """

    def __init__(
        self,
        spark: SparkSession,
        raw_dir: str,
        location: str | None = None,
        as_of: date = AS_OF,
        synced_through: datetime | None = None,
    ):
        self.spark = spark
        self.raw_dir = str(raw_dir).rstrip("/")
        self.location = (
            str(location).rstrip("/")
            if location
            else new_scratch_path(spark, "warehouse")
        )
        self.as_of = as_of
        self.synced_through = synced_through

    def during(self, run: Run) -> Warehouse:
        """Return this warehouse with the as-of date and sync cutoff of a scheduled run."""
        return Warehouse(
            self.spark, self.raw_dir, self.location, run.as_of, run.synced_through
        )

    def recent(
        self, spec: StagingSpec, time_column: str, since: datetime | None
    ) -> DataFrame:
        """Read a raw table, skipping files whose maximum `time_column` (cursor or `synced_at`) is before `since`."""
        index = self.stored_in("landings", spec.source, landings.FILE_KEY)
        files = landings.find_files_since(
            index, self.raw_dir, [spec.cursor, "synced_at"], time_column, since
        )
        return raw.read_raw(
            self.spark, self.raw_dir, spec.source, self.synced_through, files
        )

    def stored(self, name: str) -> StoredTable:
        """Return a model's stored table. Each layer and intermediate domain has its own area for access control."""
        model = MODELS[name]
        return self.stored_in(
            model.area,
            name,
            model.key,
            sorted_by=model.sorted_by,
            dated_by=model.dated_by,
        )

    def stored_in(
        self, area: str, name: str, key: Sequence[str], **layout: str | None
    ) -> StoredTable:
        """Return a stored table by area and name, for non-model tables such as snapshots and logs."""
        return StoredTable(self.spark, f"{self.location}/{area}/{name}", key, **layout)

    def table(self, name: str) -> DataFrame:
        """Read a raw table or model as of the run date. Unmaterialized models are computed from their inputs."""
        return self._resolve(name, {}, {})

    def tables(self, *names: str) -> list[DataFrame]:
        """Read several tables, resolving shared dependencies once so that all use the same versions."""
        resolved: dict[str, DataFrame] = {}
        return [self._resolve(name, resolved, {}) for name in names]

    def publish(
        self,
        name: str,
        audit: Callable[[DataFrame], object] = lambda df: None,
        build_id: str | None = None,
        use_shared_join: bool = False,
    ) -> DataFrame:
        """Overwrite a model's table, or register its view under the model name, and return its DataFrame.

        Follows write-audit-publish: `audit` runs before readers see the new data, and if it raises, the current table
        is kept. A table already published with the same `build_id` is not rebuilt. Input versions are recorded in the
        table metadata so that incremental jobs can resume from it. See `attempt` for `use_shared_join`.
        """
        if MODELS[name].is_view:
            df = self._derive(name, {}, {})
            audit(df)
            df.createOrReplaceTempView(name)
            return df
        table = self.stored(name)
        if (
            build_id
            and (current := table.version())
            and current.notes.get("build_id") == build_id
        ):
            return table.read(current)
        versions: dict[str, int] = {}
        steps = {"arrange": table.by_day} if MODELS[name].arranges_early else {}
        df = self._derive(name, {}, versions, use_shared_join, **steps)
        notes = {**versions, "build_id": build_id, "as_of": self.as_of.isoformat()}
        draft = table.draft(df, notes, arranged=MODELS[name].arranges_early)
        if use_shared_join and name == SHARED_JOIN_MODEL:
            columns = dict(draft.columns)
            hidden = {
                column: columns.pop(column) for column in PASSTHROUGH_COLUMNS.values()
            }
            draft = replace(
                draft,
                columns=columns,
                dropped_columns=list(hidden),
                notes={**notes, "carried": hidden},
            )
        df = table.read(draft)
        audit(df)
        table.publish(draft)
        return df

    def build(
        self, names: Iterable[str], build_id: str | None = None
    ) -> dict[str, DataFrame]:
        """Build and publish only the given models.

        If a model fails, downstream models keep their current tables, the rest finish, and the error is raised.
        """
        return {
            name: future.result()
            for name, future in self.attempt(names, build_id=build_id).items()
        }

    def attempt(
        self,
        names: Iterable[str],
        audit: Callable[[str, DataFrame], object] = lambda name, df: None,
        audited_after: Mapping[str, Iterable[str]] | None = None,
        build_id: str | None = None,
    ) -> dict[str, Future[DataFrame]]:
        """Publish models concurrently and return a completed future for each. Errors propagate to downstream models.

        A model is written as soon as its inputs are available, but audited and published only after all its upstream
        models are published. Its audit also waits for the models in its `audited_after` entry to succeed or fail.

        When revenue, fraud flags and facts are built together, trips and payments are joined only once. The revenue
        files then include passthrough columns hidden from readers, and the other two models are built from those files.
        """
        names = set(names)
        use_shared_join = SHARED_JOIN_MODEL in names and all(
            name in names for name in MODELS if MODELS[name].after_join
        )
        futures: dict[str, Future[DataFrame]] = {}

        def get_futures(models: Iterable[str]) -> list[Future[DataFrame]]:
            return [futures[model] for model in sorted(models) if model in futures]

        def publish_when_ready(name: str) -> DataFrame:
            def audit_when_ready(df: DataFrame) -> None:
                for future in get_futures(upstream(name)):
                    future.result()
                wait(get_futures((audited_after or {}).get(name, ())))
                audit(name, df)

            inputs = MODELS.keys() & MODELS[name].inputs
            for future in get_futures(inputs.union(*map(upstream, inputs))):
                future.result()
            if use_shared_join and MODELS[name].after_join:
                wait(get_futures([SHARED_JOIN_MODEL]))
            return self.publish(name, audit_when_ready, build_id, use_shared_join)

        with ThreadPoolExecutor(max_workers=len(MODELS)) as pool:
            for name in sorted(names, key=list(MODELS).index):
                futures[name] = pool.submit(
                    inheritable_thread_target(self.spark)(publish_when_ready), name
                )
        return futures

    def register_views(self) -> None:
        """Register temp views for `spark.sql`: raw tables and models by name, other tables as `<area>_<name>`."""
        for table in find_tables(self.spark, self.location):
            table.read().createOrReplaceTempView(
                table.path.removeprefix(f"{self.location}/").replace("/", "_")
            )
        names = [*raw.SCHEMAS, *MODELS]
        for name, df in zip(names, self.tables(*names)):
            df.createOrReplaceTempView(name)

    def _resolve(
        self, name: str, resolved: dict[str, DataFrame], versions: dict[str, int]
    ) -> DataFrame:
        """Resolve a table, memoizing DataFrames in `resolved` and recording stored table versions in `versions`."""
        if name in resolved:
            return resolved[name]
        if name in raw.SCHEMAS:
            df = raw.read_raw(self.spark, self.raw_dir, name, self.synced_through)
        elif not MODELS[name].is_view and (version := self.stored(name).version()):
            df, versions[name] = self.stored(name).read(version), version.number
            if MODELS[name].redated:
                df = MODELS[name].redated(df, self.as_of)
        else:
            logger.info(
                "%s is not stored, so it is worked out from %s",
                name,
                ", ".join(MODELS[name].inputs),
            )
            df = self._derive(name, resolved, versions)
        return resolved.setdefault(name, df)

    def _derive(
        self,
        name: str,
        resolved: dict[str, DataFrame],
        versions: dict[str, int],
        use_shared_join: bool = False,
        **steps,
    ) -> DataFrame:
        model = MODELS[name]
        inputs = [self._resolve(source, resolved, versions) for source in model.inputs]
        if use_shared_join and name == SHARED_JOIN_MODEL:
            return build_revenue_with_passthrough(*inputs)
        if (
            use_shared_join
            and model.after_join
            and (joined := self._stored_join(model.inputs[:2], versions)) is not None
        ):
            return model.after_join(joined, *inputs[2:], **steps)
        return model.rows(inputs, self.as_of, **steps)

    def _stored_join(
        self, sources: Sequence[str], versions: Mapping[str, int]
    ) -> DataFrame | None:
        """Return the paid trips from the revenue files if built from exactly these source versions, otherwise None."""
        table = self.stored(SHARED_JOIN_MODEL)
        version = table.version()
        if (
            not version
            or version.replaced_in != version.number
            or "carried" not in version.notes
        ):
            return None
        lineage, trips_model = version.notes, MODELS[SHARED_JOIN_MODEL].inputs[0]
        if trips_model in lineage:
            lineage = {
                **self.stored(trips_model).version(lineage[trips_model]).notes,
                **lineage,
            }
        if not all(
            source in versions and versions[source] == lineage.get(source)
            for source in sources
        ):
            return None
        return extract_paid_trips(
            table.read(
                replace(
                    version, columns={**version.columns, **version.notes["carried"]}
                )
            )
        )
