"""Load specifications: one TableSpec per staging load, parsed from config rows."""

from __future__ import annotations

import dataclasses
import datetime as dt
from collections.abc import Mapping

from lakehist.functions.columns import LINEAGE_COLS, LOAD_COL, ONE_MINUTE, SOFT_DELETE_COLS, unique_names


@dataclasses.dataclass(frozen=True)
class TableSpec:
    """How one source table becomes one history table.

    keys: the key columns, empty for a keyless snapshot.
    change_col: the change time; it orders versions and starts them.
    columns: the selected columns, or None for all source columns.
    delete_col: a hard-delete timestamp column, or None.
    soft_delete: carry __is_deleted and __deleted_at without closing rows.
    start_offset: added to the change time to start a version.
    close_gap: subtracted from the next change time to end a version.
    on_drift: 'rebuild' reloads history when tracked columns change,
        'evolve' adds new columns to history as NULL and merges.
    """

    source_schema: str
    source_table: str
    sink_schema: str
    sink_table: str
    keys: tuple[str, ...]
    change_col: str
    columns: tuple[str, ...] | None = None
    delete_col: str | None = None
    soft_delete: bool = False
    start_offset: dt.timedelta = dt.timedelta(0)
    close_gap: dt.timedelta = ONE_MINUTE
    on_drift: str = "rebuild"
    source_lakehouse: str | None = None
    sink_lakehouse: str | None = None

    @property
    def keyless(self) -> bool:
        return not self.keys

    def audit_columns(self) -> list[str]:
        """Columns that are carried but never compared."""
        cols = [LOAD_COL, *LINEAGE_COLS]
        if self.delete_col:
            cols.append(self.delete_col)
        if self.soft_delete:
            cols.extend(SOFT_DELETE_COLS)
        return cols

    def selected(self, source_columns: list[str]) -> list[str]:
        """The columns this load reads: all, or the list plus load time, lineage and delete column."""
        if self.columns is None:
            return list(source_columns)
        extra = [LOAD_COL, *LINEAGE_COLS]
        if self.delete_col:
            extra.append(self.delete_col)
        return unique_names([*self.columns, *extra])

    def tracked(self, columns: list[str]) -> list[str]:
        """Columns whose change makes a new version: all but load time, lineage and delete columns."""
        skip = set(self.audit_columns()) | set(SOFT_DELETE_COLS)
        if self.delete_col:
            skip.add(self.delete_col)
        return [c for c in columns if c not in skip and not c.startswith("__effective") and c != "__is_active"]


def _blank_to_none(value: object) -> str | None:
    if value is None:
        return None
    text = str(value)
    return text if text.strip() else None


def spec_from_config(row: Mapping[str, object], soft_delete: bool = False) -> TableSpec:
    """Build a TableSpec from one load_config row; blank fields count as NULL."""
    get = {k: _blank_to_none(v) for k, v in row.items()}
    key_text = get.get("primary_key")
    keys = tuple(k.strip() for k in key_text.split("|")) if key_text else ()
    cols_text = get.get("selected_columns")
    columns = tuple(c.strip() for c in cols_text.split(",")) if cols_text else None
    delete_col = get.get("hard_delete_column")
    return TableSpec(
        source_schema=(get["source_schema"] or "").strip(),
        source_table=(get["source_table_name"] or "").strip(),
        sink_schema=(get["sink_schema"] or "").strip(),
        sink_table=(get["sink_table_name"] or "").strip(),
        keys=keys,
        change_col=(get["incremental_column"] or "").strip(),
        columns=columns,
        delete_col=None if soft_delete else (delete_col.strip() if delete_col else None),
        soft_delete=soft_delete,
        start_offset=dt.timedelta(seconds=1) if soft_delete else dt.timedelta(0),
        on_drift="evolve" if soft_delete else "rebuild",
        source_lakehouse=get.get("source_lh"),
        sink_lakehouse=get.get("sink_lh"),
    )
