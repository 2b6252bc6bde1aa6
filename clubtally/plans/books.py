"""The club's raw sheets and the typed books tables built from them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clubtally.operators import loading
from clubtally.sources.sheets import read_sheet

CLUB_SHEETS = (
    "roster", "attendance_grid", "dues_sheet", "price_sheet", "charge_sheet",
    "payment_sheet", "notice_board",
)

# Books table name and the raw sheet it is loaded from.
BOOKS_TABLES = (
    ("members", "roster"), ("attendance", "attendance_grid"), ("dues", "dues_sheet"),
    ("prices", "price_sheet"), ("charges", "charge_sheet"), ("payments", "payment_sheet"),
)


class Sheets:
    """Raw sheet tabs, every cell as exported.

    Built from DataFrames (``Sheets(roster=df, ...)``) or from a folder
    (``Sheets.from_root``), in which case a tab is read when first used.
    """

    NAMES = CLUB_SHEETS

    def __init__(self, spark: SparkSession | None = None, root: str | None = None, **frames):
        self._spark, self._root, self._frames = spark, root, dict(frames)

    @classmethod
    def from_root(cls, spark: SparkSession, root: str) -> "Sheets":
        return cls(spark, root)

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in self.NAMES:
            raise AttributeError(name)
        if name not in self._frames:
            if self._root is None:
                raise AttributeError(f"sheet {name} was not given")
            self._frames[name] = read_sheet(self._spark, self._root, name)
        return self._frames[name]


class Books:
    """Typed books tables and the rows their loaders rejected.

    Each table is loaded when first used, so a job that needs the members
    and the attendance never plans the charge or payment loaders.  The
    member table is checkpointed (reliably, in the checkpoint directory)
    because every other loader checks its ids against it: the roster is
    then read and deduplicated once instead of once per consumer.
    ``materialize`` is applied to each loader's flagged rows (see
    ``operators.loading``) when both tables and rejects are needed.
    """

    def __init__(self, sheets: Sheets, materialize=None):
        self._sheets = sheets
        self._hook = {} if materialize is None else {"materialize": materialize}
        self._loaded = {}
        self._tables = {}

    def _load(self, name: str) -> loading.Loaded:
        if name not in self._loaded:
            s, hook = self._sheets, self._hook
            if name == "members":
                roster = loading.load_roster(s.roster)
                self._loaded[name] = loading.Loaded(roster.table.checkpoint(eager=True),
                                                    roster.rejected)
            elif name == "attendance":
                self._loaded[name] = loading.unpivot_attendance(s.attendance_grid, self.members, **hook)
            elif name == "dues":
                self._loaded[name] = loading.load_dues(s.dues_sheet, self.members, **hook)
            elif name == "prices":
                self._loaded[name] = loading.load_prices(s.price_sheet, **hook)
            elif name == "charges":
                self._loaded[name] = loading.load_charges(s.charge_sheet, self.members, **hook)
            elif name == "payments":
                self._loaded[name] = loading.load_payments(s.payment_sheet, self.members, **hook)
            else:
                raise KeyError(name)
        return self._loaded[name]

    def table(self, name: str) -> DataFrame:
        if name not in self._tables:
            self._tables[name] = self._load(name).table
        return self._tables[name]

    def unchecked(self, name: str) -> DataFrame:
        """Charges or payments whose member ids are still to be looked up.

        One member can have a large share of all rows, so totals are summed
        per id first and only the sums meet the member table.
        """
        if name in self._tables:
            return self._tables[name]
        load, sheet = {"charges": (loading.load_charges, "charge_sheet"),
                       "payments": (loading.load_payments, "payment_sheet")}[name]
        return load(getattr(self._sheets, sheet), None).table

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        if name == "quarantine":
            parts = [self._load(n).rejected for n, _ in BOOKS_TABLES]
            out = parts[0]
            for part in parts[1:]:
                out = out.unionByName(part)
            return out
        if name in dict(BOOKS_TABLES):
            return self.table(name)
        raise AttributeError(name)

    def __setattr__(self, name: str, value) -> None:
        if name.startswith("_"):
            object.__setattr__(self, name, value)
        else:
            self._tables[name] = value


def read_sheets(spark: SparkSession, root: str, with_notices: bool = False) -> Sheets:
    """The club's sheet tabs in a folder of tables, read when first used."""
    return Sheets.from_root(spark, root)


def load_books(sheets: Sheets, materialize=None) -> Books:
    """The six books tables and the rows their loaders rejected (lazily)."""
    return Books(sheets, materialize)


def books_from(spark: SparkSession, root: str) -> Books:
    return load_books(read_sheets(spark, root))
