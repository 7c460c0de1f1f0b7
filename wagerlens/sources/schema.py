"""Declared schema of the eleven betting tables.

Each table lists its columns in file order with Spark types and whether the
declared model allows NULL. Columns the daily extract does not carry are
still declared (``in_extract=False``) and are added as typed NULLs on load.
Keys, unique columns, foreign keys and enumerations drive the constraint
audit; nothing here is enforced on load.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql.types import (DataType, DecimalType, IntegerType, LongType,
                               StringType, StructField, StructType,
                               TimestampNTZType)

MONEY = DecimalType(12, 2)
ODDS = DecimalType(8, 3)
TS = TimestampNTZType()
BIGINT = LongType()
INT = IntegerType()
STR = StringType()


@dataclass(frozen=True)
class Column:
    name: str
    dtype: DataType
    nullable: bool = False
    in_extract: bool = True


@dataclass(frozen=True)
class Table:
    name: str
    columns: tuple[Column, ...]
    unique: tuple[tuple[str, ...], ...] = ()
    foreign_keys: dict[str, tuple[str, str]] = field(default_factory=dict)
    enums: dict[str, tuple[str, ...]] = field(default_factory=dict)
    free_text: bool = False  # values may hold line breaks

    @property
    def key(self) -> str:
        return self.columns[0].name

    def schema(self, extract_only: bool = False) -> StructType:
        return StructType([StructField(c.name, c.dtype, True) for c in self.columns
                           if c.in_extract or not extract_only])

    def column_names(self) -> list[str]:
        return [c.name for c in self.columns]


def _c(name, dtype, nullable=False, in_extract=True):
    return Column(name, dtype, nullable, in_extract)


TABLES: dict[str, Table] = {t.name: t for t in [
    Table("sports", (
        _c("sport_id", INT), _c("name", STR), _c("slug", STR)),
        unique=(("name",), ("slug",))),
    Table("competitions", (
        _c("competition_id", INT), _c("sport_id", INT), _c("name", STR),
        _c("country_code", STR, True)),
        foreign_keys={"sport_id": ("sports", "sport_id")}),
    Table("players", (
        _c("user_id", BIGINT), _c("username", STR), _c("email", STR),
        # Declared required, but the extract delivers NULLs.
        _c("country_code", STR), _c("currency", STR),
        _c("registration_ts", TS), _c("first_deposit_ts", TS, True),
        _c("status", STR), _c("vip_tier", STR, True),
        _c("last_login_ts", TS, True, in_extract=False)),
        unique=(("username",), ("email",)),
        # Account states and loyalty tiers.
        enums={"status": ("active", "suspended", "closed"),
               "vip_tier": ("bronze", "silver", "gold", "platinum")}),
    Table("sport_events", (
        _c("event_id", BIGINT), _c("competition_id", INT), _c("home_team", STR),
        _c("away_team", STR), _c("scheduled_start", TS), _c("status", STR),
        _c("result", STR, True), _c("actual_start", TS, True, in_extract=False)),
        foreign_keys={"competition_id": ("competitions", "competition_id")},
        # Match states.
        enums={"status": ("prematch", "live", "suspended", "settled", "cancelled")}),
    Table("markets", (
        _c("market_id", BIGINT), _c("event_id", BIGINT), _c("market_type", STR),
        _c("status", STR), _c("result_key", STR, True, in_extract=False)),
        foreign_keys={"event_id": ("sport_events", "event_id")},
        # Market states.
        enums={"status": ("open", "suspended", "settled", "cancelled")}),
    Table("selections", (
        _c("selection_id", BIGINT), _c("market_id", BIGINT), _c("name", STR),
        _c("odds", ODDS, True), _c("result", STR, True)),
        foreign_keys={"market_id": ("markets", "market_id")},
        # Outcome of a priced selection.
        enums={"result": ("win", "lose", "void")}),
    Table("bets", (
        _c("bet_id", BIGINT), _c("user_id", BIGINT, True), _c("bet_type", STR),
        _c("stake", MONEY), _c("potential_payout", MONEY),
        _c("actual_payout", MONEY, True), _c("status", STR), _c("placed_ts", TS),
        _c("settled_ts", TS, True), _c("currency", STR)),
        foreign_keys={"user_id": ("players", "user_id")},
        # Slip types and bet states.
        enums={"bet_type": ("single", "accumulator", "system"),
               "status": ("pending", "won", "lost", "void", "cashed_out")}),
    Table("bet_selections", (
        _c("id", BIGINT), _c("bet_id", BIGINT), _c("selection_id", BIGINT),
        _c("odds_at_place", ODDS, True)),
        unique=(("bet_id", "selection_id"),),
        foreign_keys={"bet_id": ("bets", "bet_id"),
                      "selection_id": ("selections", "selection_id")}),
    Table("payments", (
        _c("transaction_id", BIGINT), _c("user_id", BIGINT), _c("type", STR),
        _c("amount", MONEY, True), _c("currency", STR), _c("status", STR),
        _c("created_ts", TS), _c("completed_ts", TS, True),
        _c("payment_method", STR, True), _c("reference", STR, True, in_extract=False)),
        foreign_keys={"user_id": ("players", "user_id")},
        # Money movement kinds and states.
        enums={"type": ("deposit", "withdrawal", "bonus", "adjustment"),
               "status": ("completed", "failed", "pending", "reversed")}),
    Table("experiments", (
        _c("experiment_id", BIGINT), _c("name", STR), _c("description", STR, True),
        _c("hypothesis", STR, True), _c("metric", STR), _c("status", STR),
        _c("start_ts", TS, True), _c("end_ts", TS, True),
        _c("min_sample_size", BIGINT, True), _c("created_ts", TS, True, in_extract=False)),
        unique=(("name",),), free_text=True,
        # Experiment life cycle.
        enums={"status": ("draft", "running", "paused", "completed")}),
    Table("experiment_assignments", (
        _c("id", BIGINT), _c("experiment_id", BIGINT), _c("user_id", BIGINT),
        _c("variant", STR), _c("assigned_ts", TS)),
        unique=(("experiment_id", "user_id"),),
        foreign_keys={"experiment_id": ("experiments", "experiment_id"),
                      "user_id": ("players", "user_id")},
        # The two arms of an experiment.
        enums={"variant": ("control", "treatment")}),
]}

TABLE_NAMES: tuple[str, ...] = tuple(TABLES)

# Tables whose size is fixed by the business, not by traffic; they are the
# only ones the library ever broadcasts by hint.
FIXED_SIZE_TABLES = ("sports", "competitions", "experiments")
