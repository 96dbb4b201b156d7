"""The set of case-tracking tables a job works on."""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame


class CaseTables:
    """Named case-tracking DataFrames, opened on first use.

    Build it from snapshot files (:func:`hearthbook.sources.files.read_case_tables`),
    from a database (:func:`hearthbook.sources.jdbc.read_case_tables_jdbc`) or from
    DataFrames already at hand (:meth:`of`).  Attribute access uses the table name,
    for example ``tables.trackedentitydatavalue``.
    """

    def __init__(self, openers: Mapping[str, Callable[[], DataFrame]]):
        self._openers = dict(openers)
        self._opened: dict[str, DataFrame] = {}

    @classmethod
    def of(cls, **frames: DataFrame) -> CaseTables:
        return cls({name: (lambda df=df: df) for name, df in frames.items()})

    @property
    def names(self) -> tuple[str, ...]:
        return tuple(self._openers)

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._opened:
            if name not in self._openers:
                raise KeyError(f"table {name} is not part of this set")
            self._opened[name] = self._openers[name]()
        return self._opened[name]

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        try:
            return self[name]
        except KeyError as exc:
            raise AttributeError(str(exc)) from None

    def replace(self, **frames: DataFrame) -> CaseTables:
        """A copy with some tables swapped for other DataFrames."""
        openers = dict(self._openers)
        for name, df in frames.items():
            openers[name] = lambda df=df: df
        return CaseTables(openers)
