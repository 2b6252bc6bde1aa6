"""Settings shared by the jobs: labels, widths, NA tokens and layouts."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import SparkSession

# Cell texts that spreadsheet exports use for "no value"; compared exactly.
# These are the tokens pandas reads as missing by default, plus the empty text.
NA_TOKENS = (
    "", "NA", "N/A", "n/a", "NULL", "null", "NaN", "nan", "-NaN", "-nan",
    "<NA>", "#NA", "#N/A", "#N/A N/A", "1.#IND", "-1.#IND", "1.#QNAN", "-1.#QNAN",
)

# Declared character widths of the books columns, per raw sheet and column.
SHEET_WIDTHS = {
    "roster": {
        "member_id": 20, "local_name": 20, "display_name": 20, "id_number": 20,
        "phone": 20, "is_employee": 1, "competes": 2,
    },
    "dues_sheet": {"member_id": 20},
    "price_sheet": {"item": 50, "tier": 20},
    "charge_sheet": {"local_name": 50, "member_id": 20, "item": 50},
    "payment_sheet": {"member_id": 20, "description": 30},
}

ROSTER_COLUMNS = (
    "member_id", "local_name", "display_name", "id_number", "birthday",
    "phone", "is_employee", "competes",
)

# Sentinel birthday stored for members whose birthday cell is blank.
UNKNOWN_BIRTHDAY = "0001-01-01"

QTY_TYPE = "decimal(24,12)"
MONEY_TYPE = "decimal(18,2)"
SUM_MONEY_TYPE = "decimal(28,2)"
BALANCE_TYPE = "decimal(38,12)"


@dataclass(frozen=True)
class BillingLabels:
    """Texts that the club's sheets use for tiers and the practice fee."""

    member: str = "社員"
    non_member: str = "非社員"
    practice_item: str = "練習費"
    employee_flag: str = "1"


DEFAULT_LABELS = BillingLabels()


@dataclass(frozen=True)
class DigestTemplate:
    """Fixed wording of the daily reminder message."""

    greeting: str = "早安，\n以下名單有未結清帳款：\n\n"
    line_format: str = "*{name}* 須繳納 ${amount}"
    footer: str = "\n\n詳細帳目請查看帳務報表。\n\n請轉帳至社團帳戶。"
    announcement_heading: str = "`今日公告事項：` "
    min_debtors: int = 2
    debt_tolerance: int = 1


DEFAULT_TEMPLATE = DigestTemplate()

# Bookkeeping category and subcategory for each expense category name of the
# shared-expense service (exact, case-sensitive); anything else is the default.
CATEGORY_MAP = {
    "Dining out": ("飲食", "晚餐"),
    "Food and drink - Other": ("飲食", "酒類"),
    "Taxi": ("交通", "計程車"),
    "Gas/fuel": ("交通", "加油費"),
    "Clothing": ("購物", "衣物"),
    "Taxes": ("個人", "稅金"),
}
DEFAULT_CATEGORY = ("購物", "市場")


@dataclass(frozen=True)
class LedgerSettings:
    """Constant fields of the 16-column bookkeeping layout."""

    account: str = "錢包"
    currency: str = "TWD"
    record_type: str = "支出"
    detail_prefix: str = "Shared expense:"


DEFAULT_LEDGER = LedgerSettings()

# The bookkeeping app's CSV header, in column order, and our column names.
LEDGER_HEADERS = (
    ("帳戶", "account"), ("幣種", "currency"), ("記錄類型", "record_type"),
    ("主類別", "category"), ("子類別", "subcategory"), ("金額", "amount"),
    ("手續費", "fee"), ("折扣", "discount"), ("名稱", "name"),
    ("商家", "merchant"), ("日期", "date"), ("時間", "time"),
    ("專案", "project"), ("描述", "detail"), ("標籤", "tags"),
    ("對象", "counterparty"),
)
LEDGER_COLUMNS = tuple(name for _, name in LEDGER_HEADERS)


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    Jobs put checkpoints, stream state and default outputs under it, so it
    must be storage that every executor sees.
    """
    path = spark.sparkContext.getCheckpointDir()
    if not path:
        path = spark.conf.get("spark.checkpoint.dir", None)
        if path:
            spark.sparkContext.setCheckpointDir(path)
    if not path:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at shared storage "
            "that every executor can reach"
        )
    return path.rstrip("/")


def lasting_root(spark: SparkSession) -> str:
    """The folder for what later sessions read again: stream state and outputs.

    Spark puts each session's checkpoints in a folder of their own below
    ``spark.checkpoint.dir``; this is that setting itself, the same every time.
    """
    path = spark.conf.get("spark.checkpoint.dir", None)
    return path.rstrip("/") if path else checkpoint_root(spark)


def output_root(spark: SparkSession) -> str:
    """Where jobs write outputs when the caller names no destination.

    ``spark.clubtally.outputDir`` wins; otherwise a folder below
    ``spark.checkpoint.dir`` is used.
    """
    path = spark.conf.get("spark.clubtally.outputDir", None)
    return path.rstrip("/") if path else lasting_root(spark) + "/clubtally-output"


# Session settings these jobs rely on at scale: adaptive execution (runtime
# join choice, partition coalescing, skewed-partition splitting) and removal
# of reliable checkpoints once their DataFrames are garbage collected.
RECOMMENDED_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}


def session_builder(app_name: str = "clubtally", shuffle_partitions: int | None = None):
    """A ``SparkSession.builder`` with the settings above.

    ``shuffle_partitions`` should grow with the data (thousands for tens of
    terabytes); adaptive execution coalesces small ones at run time.
    """
    builder = SparkSession.builder.appName(app_name)
    for key, value in RECOMMENDED_SETTINGS.items():
        builder = builder.config(key, value)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return builder
