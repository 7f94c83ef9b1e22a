"""Extract rows for multiple roles in a single pass over the sheets."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Mapping, Sequence
from functools import cached_property
from threading import Lock

from pyspark.sql import DataFrame

from furrow.functions.cells import quoted
from furrow.operators.cleaning import check_mapping, last_parents, mapped_cells
from furrow.operators.dedup import dedup_keep_last
from furrow.operators.joins import union_all
from furrow.operators.sizing import KeyPartitioner
from furrow.rules import Role, RuleBook
from furrow.session import SharedSettings, measured

_ROWS_PER_TASK = 500_000
# Allows sheets partitioned by file to be joined on file and key without another shuffle.
_copartition_settings = SharedSettings(
    {"spark.sql.requireAllClusterKeysForCoPartition": "false"}
)


class Extraction:
    """Extracts the last row per file and key for every role of ``tables``.

    Roles that map the same sheets share the scan, join, trimming and deduplication. Each step operates
    within one export file, so a single shuffle by file is enough; files too large for one task are
    shuffled by key at each step. The result is materialized on first access. Each output file is sorted
    by role, so reading one role skips the data pages of the others.
    """

    def __init__(
        self, sheets: Mapping[str, DataFrame], rules: RuleBook, tables: Sequence[str]
    ):
        self._sheets = sheets
        self._roles = [role for table in tables for role in rules.roles(table)]
        self._by_chain = defaultdict(list)
        self._storing = Lock()
        for role in self._roles:
            chain = tuple(rules.sheet_chain(role))
            check_mapping({name: sheets[name].columns for name in chain}, role)
            self._by_chain[chain].append(role)

    def plan(self) -> DataFrame:
        """Union all roles into one schema: ``role``, ``file_name``, ``position``, and numbered keys and fields."""
        sizing_df = union_all(
            self._sheets[chain[-1]].selectExpr(
                "file_name", f"explode(sequence(1, {len(roles)}))"
            )
            for chain, roles in self._by_chain.items()
        )
        partitioner = KeyPartitioner(sizing_df, ["file_name"], _ROWS_PER_TASK)
        subset_fns = (
            [partitioner.together, partitioner.rest]
            if partitioner.crowded
            else [partitioner.together]
        )
        return union_all(
            self._of_chain(
                {name: subset_fn(self._sheets[name]) for name in chain}, roles
            )
            for chain, roles in self._by_chain.items()
            for subset_fn in subset_fns
        )

    def rows(self, role: Role) -> DataFrame:
        """Return the rows for ``role``, with the shared columns renamed to its field names."""
        with self._storing:
            role_df = self._stored.filter(f"role = {self._roles.index(role)}")
        field_exprs = (
            f"{column} AS {quoted(name)}"
            for name, column in _shared_columns_by_field(role).items()
        )
        return role_df.selectExpr("file_name", "position", *field_exprs)

    @cached_property
    def _stored(self) -> DataFrame:
        sorted_df = self.plan().sortWithinPartitions("role", "file_name", "position")
        with _copartition_settings.held(sorted_df.sparkSession):
            materialized_df = measured(sorted_df, compact=True)
        # Coalesce small files, because every task of every role has to initialize that role's rules.
        return materialized_df.coalesce(1 + materialized_df.count() // _ROWS_PER_TASK)

    def _of_chain(
        self, chain: Mapping[str, DataFrame], roles: Sequence[Role]
    ) -> DataFrame:
        sources = sorted(
            {
                (rule.ref_table, rule.ref_field)
                for role in roles
                for rule in role.mappings
            }
        )
        sheets = last_parents(chain, *roles)
        cells_df = mapped_cells(
            sheets, {f"cell_{index}": source for index, source in enumerate(sources)}
        )
        shared_columns = sorted(
            {
                column
                for role in roles
                for column in _shared_columns_by_field(role).values()
            }
        )

        def build_role_struct(role: Role) -> str:
            cell_by_column = {
                _shared_columns_by_field(role)[
                    rule.field_name
                ]: f"cell_{sources.index((rule.ref_table, rule.ref_field))}"
                for rule in role.mappings
            }
            struct_fields = ", ".join(
                f"{cell_by_column.get(column, 'string(NULL)')} AS {column}"
                for column in shared_columns
            )
            return f"struct({self._roles.index(role)} AS role, {struct_fields})"

        exploded_df = cells_df.selectExpr(
            "file_name",
            "position",
            f"inline(array({', '.join(map(build_role_struct, roles))}))",
        )
        key_columns = [column for column in shared_columns if column.startswith("key_")]
        return dedup_keep_last(
            exploded_df, ["role", "file_name", *key_columns], ["position"]
        )


def _shared_columns_by_field(role: Role) -> dict[str, str]:
    """Map each of a role's fields to its column in the shared schema."""
    names = list(dict.fromkeys(rule.field_name for rule in role.mappings))
    non_key_fields = [name for name in names if name not in role.keys]
    return {
        name: (
            f"field_{non_key_fields.index(name)}"
            if name in non_key_fields
            else f"key_{role.keys.index(name)}"
        )
        for name in names
    }
