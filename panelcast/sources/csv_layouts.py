"""Schemas of the three raw CSV files, with column expressions to validate and parse their lines.

Every comma in these files is a delimiter. A field may be padded with spaces and enclosed in one pair
of double quotes. Spark's CSV reader handles quotes differently, accepts numbers such as ``1e5`` and
silently drops blank lines, so lines are read as text and validated against a regex instead.
"""

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from panelcast.columns import KEY, STORE_WEEK

NULL_VALUES = ("NaN", "NA", "")

_PATTERNS = {
    "bigint": "[0-9]{1,18}",
    "int": "[0-9]{1,9}",
    "double": r"-?[0-9]++(?:\.[0-9]++)?",
    "date": "(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}",
    "boolean": "(?i:true|false)",
    "string": "[^,]*+",
}


@dataclass(frozen=True)
class CsvColumn:
    """A CSV column definition: its header title, and its name and data type in the loaded table."""

    title: str
    name: str
    kind: str
    optional: bool = False

    @property
    def pattern(self) -> str:
        value_pattern = "|".join(
            [_PATTERNS[self.kind], *(NULL_VALUES if self.optional else ())]
        )
        return f' *+(?:"(?:{value_pattern})"|{value_pattern}) *+'

    def value(self, field: Column) -> Column:
        """Parse a field that matches the pattern into this column's data type."""
        if self.kind == "string":
            content = cleaned(field)
            return F.when(~content.isin(*NULL_VALUES), content)
        value = F.btrim(field, F.lit(' "')).try_cast(self.kind)
        return F.nanvl(value, F.lit(None)) if self.kind == "double" else value

    def accepts(self, field: Column) -> Column:
        matches = field.rlike(rf"\A{self.pattern}\z")
        return matches if self.optional else matches & self.value(field).isNotNull()


@dataclass(frozen=True)
class CsvLayout:
    """The schema of one CSV file type. Methods expect a line without its line ending."""

    table: str
    file_name: str
    key: tuple[str, ...]
    cells: tuple[CsvColumn, ...]

    @property
    def header(self) -> str:
        return ",".join(column.title for column in self.cells)

    def values(self, line: Column) -> list[Column]:
        """Parse a valid line into typed columns."""
        return [
            column.value(field).alias(column.name)
            for column, field in self._texts(line)
        ]

    def is_good(self, line: Column) -> Column:
        is_valid = line.rlike(
            rf"\A{','.join(column.pattern for column in self.cells)}\z"
        )
        for column, field in self._texts(line):
            # A value can match the date pattern without being a valid calendar date.
            if column.kind == "date":
                is_valid &= column.value(field).isNotNull()
        return is_valid

    def has_wrong_width(self, line: Column) -> Column:
        return F.size(F.split(line, ",")) != len(self.cells)

    def is_header(self, line: Column) -> Column:
        return line.isin(self.header, "\N{BYTE ORDER MARK}" + self.header)

    def fault(self, line: Column) -> Column:
        """Return a line's rejection reason: ``blank``, ``header``, ``wrong_width`` or ``bad_<column>``."""
        reason = (
            F.when(is_blank(line), "blank")
            .when(self.is_header(line), "header")
            .when(self.has_wrong_width(line), "wrong_width")
        )
        for column, field in self._texts(line):
            reason = reason.when(~column.accepts(field), f"bad_{column.name}")
        return reason

    def _texts(self, line: Column) -> list[tuple[CsvColumn, Column]]:
        fields = F.split(line, ",")
        return [
            (column, F.get(fields, index)) for index, column in enumerate(self.cells)
        ]


def cleaned(cell: Column) -> Column:
    """Trim surrounding spaces from a field, then strip one pair of enclosing double quotes."""
    return F.regexp_replace(F.trim(cell), r'(?s)\A"(.*)"\z', "$1")


def is_blank(line: Column) -> Column:
    return F.trim(line) == ""


def strip_carriage_return(line: Column) -> Column:
    return F.when(line.endswith("\r"), F.left(line, F.length(line) - 1)).otherwise(line)


_STORE = CsvColumn("Store", "store", "bigint")
_DATE = CsvColumn("Date", "week_date", "date")

SALES_CSV = CsvLayout(
    table="dept_sales",
    file_name="train.csv",
    key=tuple(KEY),
    cells=(
        _STORE,
        CsvColumn("Dept", "dept", "bigint"),
        _DATE,
        CsvColumn("Weekly_Sales", "weekly_sales", "double", optional=True),
        CsvColumn("IsHoliday", "is_holiday", "boolean"),
    ),
)

STORES_CSV = CsvLayout(
    table="stores",
    file_name="stores.csv",
    key=("store",),
    cells=(
        _STORE,
        CsvColumn("Type", "store_type", "string", optional=True),
        CsvColumn("Size", "store_size", "int", optional=True),
    ),
)

COVARIATES_CSV = CsvLayout(
    table="covariates",
    file_name="features.csv",
    key=tuple(STORE_WEEK),
    cells=(
        _STORE,
        _DATE,
        CsvColumn("Temperature", "temperature", "double", optional=True),
        CsvColumn("Fuel_Price", "fuel_price", "double", optional=True),
        *(
            CsvColumn(f"MarkDown{n}", f"markdown{n}", "double", optional=True)
            for n in range(1, 6)
        ),
        CsvColumn("CPI", "cpi", "double", optional=True),
        CsvColumn("Unemployment", "unemployment", "double", optional=True),
        CsvColumn("IsHoliday", "is_holiday", "boolean", optional=True),
    ),
)

CSV_LAYOUTS = (SALES_CSV, STORES_CSV, COVARIATES_CSV)
