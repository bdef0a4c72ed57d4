"""Build storage paths for drive-test logs."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, concat, lit, upper, when

from waferlens.functions.values import map_lookup


@dataclass(frozen=True)
class LogLayout:
    """A site's log storage layout. Root paths end in ``/`` and are keyed by upper-case repository type."""

    roots: Mapping[str, str]
    default_root: str
    table_ids: Mapping[str, str]

    def root(self, repo_type: Column | str) -> Column:
        """Return the root path for a repository type (case-insensitive), falling back to ``default_root``."""
        return coalesce(
            map_lookup(upper(repo_type), self.roots), lit(self.default_root)
        )

    def path(
        self,
        repo_type: Column | str,
        queue: Column | str,
        sbr: Column | str,
        sn: Column | str,
        table: Column | str,
    ) -> Column:
        """Build ``<root><queue>/<sbr>-<sn>/output-combine/<sbr>-<sn>-<table id>.csv``.

        Only reliability repositories store one file per drive and table. Returns null for other repository types,
        unknown tables and null path components.
        """
        drive_id = concat(sbr, lit("-"), sn)
        directory = concat(
            self.root(repo_type), queue, lit("/"), drive_id, lit("/output-combine/")
        )
        file_name = concat(
            drive_id, lit("-"), map_lookup(table, self.table_ids), lit(".csv")
        )
        return when(upper(repo_type).contains("RELI"), concat(directory, file_name))
