"""Order tables by their foreign key dependencies."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from graphlib import CycleError, TopologicalSorter

from forumlake.sources.specs import ForeignKey


def sort_tables_topologically(foreign_keys: Iterable[ForeignKey]) -> list[str]:
    """Return all tables in ``foreign_keys``, parents first. Raise ``ValueError`` on a cycle."""
    sorter: TopologicalSorter[str] = TopologicalSorter()
    for fk in foreign_keys:
        sorter.add(fk.table, fk.parent)
    try:
        return list(sorter.static_order())
    except CycleError as error:
        raise ValueError(
            f"foreign keys form a cycle: {' <- '.join(error.args[1])}"
        ) from error


def compute_table_depths(
    root: str, foreign_keys: Sequence[ForeignKey]
) -> dict[str, int]:
    """Map each table with a foreign key path to ``root`` to its longest path length, parents first."""
    depths = {root: 0}
    for table in sort_tables_topologically(foreign_keys):
        path_lengths = [
            depths[fk.parent] + 1
            for fk in foreign_keys
            if fk.table == table and fk.parent in depths
        ]
        if path_lengths:
            depths[table] = max(path_lengths)
    return depths
