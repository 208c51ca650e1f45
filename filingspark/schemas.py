"""The one schema registry for the seven filing tables.

Every table is declared once, with its warehouse column names, Spark types, the
source header each column is read from (the publisher's header, matched without
regard to case), maximum lengths, required flags and key. Normalization, loading,
staging and the data-quality audits are all generated from these declarations.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import types as T

TYPES = {
    "string": T.StringType(),
    "date": T.DateType(),
    "int": T.IntegerType(),
    "bigint": T.LongType(),
}


@dataclass(frozen=True)
class Column:
    name: str                      # warehouse name
    dtype: str = "string"          # one of TYPES
    source: str | None = None      # raw header (lower case) when it differs
    max_length: int | None = None  # publisher's maximum length in characters
    required: bool = False         # publisher marks the field as required
    upper: bool = False            # upper-cased at load (codes compared exactly)

    @property
    def raw(self) -> str:
        return self.source or self.name

    @property
    def spark_type(self) -> T.DataType:
        return TYPES[self.dtype]


@dataclass(frozen=True)
class Table:
    name: str
    columns: tuple[Column, ...]
    key: tuple[str, ...]
    code_lists: dict[str, tuple[str, ...]] = field(default_factory=dict)

    @property
    def raw_name(self) -> str:
        return f"raw_{self.name}"

    @property
    def column_names(self) -> list[str]:
        return [c.name for c in self.columns]

    def column(self, name: str) -> Column:
        for c in self.columns:
            if c.name == name:
                return c
        raise KeyError(name)

    @property
    def schema(self) -> T.StructType:
        """Typed schema with the lineage columns in front."""
        fields = [T.StructField("archive", T.StringType()), T.StructField("line_no", T.LongType())]
        fields += [T.StructField(c.name, c.spark_type) for c in self.columns]
        return T.StructType(fields)

    @property
    def data_schema(self) -> T.StructType:
        """Typed schema without lineage."""
        return T.StructType([T.StructField(c.name, c.spark_type) for c in self.columns])


def _c(*args, **kwargs) -> Column:
    return Column(*args, **kwargs)


ACCESSION = _c("accession_number", max_length=25, required=True)

SUBMISSION = Table(
    "submission",
    (
        ACCESSION,
        _c("filing_date", "date", required=True),
        _c("submissiontype", max_length=10, required=True),
        _c("cik", "bigint", max_length=10, required=True),
        _c("periodofreport", "date", required=True),
    ),
    key=("accession_number",),
    code_lists={"submissiontype": ("13F-HR", "13F-HR/A", "13F-NT", "13F-NT/A")},
)

COVERPAGE = Table(
    "coverpage",
    (
        ACCESSION,
        _c("reportcalendarorquarter", "date", required=True),
        _c("isamendment", max_length=1),
        _c("amendmentno", "int", max_length=2),
        _c("amendmenttype", max_length=20),
        _c("confdeniedexpired", max_length=1),
        _c("datedeniedexpired", "date"),
        _c("datereported", "date"),
        _c("reasonfornonconfidentiality", max_length=40),
        _c("filingmanager_name", max_length=150, required=True),
        _c("filingmanager_street1", max_length=40),
        _c("filingmanager_street2", max_length=40),
        _c("filingmanager_city", max_length=30),
        _c("filingmanager_stateorcountry", max_length=2),
        _c("filingmanager_zipcode", max_length=10),
        _c("reporttype", max_length=30, required=True),
        _c("form13ffilenumber", max_length=17),
        _c("crdnumber", max_length=9),
        _c("secfilenumber", max_length=17),
        _c("provideinfoforinstruction5", max_length=1, required=True),
        _c("additionalinformation", max_length=4000),
    ),
    key=("accession_number",),
    code_lists={
        "isamendment": ("Y", "N"),
        "amendmenttype": ("RESTATEMENT", "NEW HOLDINGS"),
        "reporttype": ("13F HOLDINGS REPORT", "13F NOTICE", "13F COMBINATION REPORT"),
    },
)

SIGNATURE = Table(
    "signature",
    (
        ACCESSION,
        _c("name", max_length=150, required=True),
        _c("title", max_length=60, required=True),
        _c("phone", max_length=20),
        _c("signature", max_length=150, required=True),
        _c("city", max_length=30, required=True),
        _c("stateorcountry", max_length=2, required=True),
        _c("signaturedate", "date", required=True),
    ),
    key=("accession_number",),
)

SUMMARYPAGE = Table(
    "summarypage",
    (
        ACCESSION,
        _c("other_included_managers", "int", source="otherincludedmanagerscount", max_length=3),
        _c("table_entry_total", "int", source="tableentrytotal", max_length=6),
        _c("table_value_total", "bigint", source="tablevaluetotal", max_length=16),
        _c("isconfidentialomitted", max_length=1),
    ),
    key=("accession_number",),
    code_lists={"isconfidentialomitted": ("Y", "N")},
)

OTHERMANAGER = Table(
    "othermanager",
    (
        ACCESSION,
        _c("othermanager_sk", "bigint", max_length=38, required=True),
        _c("cik", "bigint", max_length=10),
        _c("form13ffilenumber", max_length=17),
        _c("crdnumber", max_length=9),
        _c("secfilenumber", max_length=17),
        _c("name", max_length=150, required=True),
    ),
    key=("accession_number", "othermanager_sk"),
)

OTHERMANAGER2 = Table(
    "othermanager2",
    (
        ACCESSION,
        _c("sequencenumber", "int", max_length=3, required=True),
        _c("cik", "bigint", max_length=10),
        _c("form13ffilenumber", max_length=17),
        _c("crdnumber", max_length=9),
        _c("secfilenumber", max_length=17),
        _c("name", max_length=150, required=True),
    ),
    key=("accession_number", "sequencenumber"),
)

INFOTABLE = Table(
    "infotable",
    (
        ACCESSION,
        _c("infotable_sk", "bigint", max_length=38, required=True),
        _c("nameofissuer", max_length=200, required=True),
        _c("titleofclass", max_length=150, required=True),
        _c("cusip", max_length=9, required=True, upper=True),
        _c("figi", max_length=12),
        _c("value", "bigint", max_length=16, required=True),
        _c("sshprnamt", "bigint", max_length=16, required=True),
        _c("sshprnamttype", max_length=10, required=True),
        _c("putcall", max_length=10),
        _c("investmentdiscretion", max_length=10, required=True),
        _c("othermanagers", source="othermanager", max_length=255),
        _c("votingauth_sole", "bigint", source="voting_auth_sole", max_length=16, required=True),
        _c("votingauth_shared", "bigint", source="voting_auth_shared", max_length=16, required=True),
        _c("votingauth_none", "bigint", source="voting_auth_none", max_length=16, required=True),
    ),
    key=("accession_number", "infotable_sk"),
    code_lists={
        "sshprnamttype": ("SH", "PRN"),
        "putcall": ("PUT", "CALL"),
        "investmentdiscretion": ("SOLE", "SHARED", "NONE"),
    },
)

# Parent first, the large holdings table last: the order the loader follows.
TABLES: dict[str, Table] = {
    t.name: t
    for t in (SUBMISSION, COVERPAGE, SIGNATURE, SUMMARYPAGE, OTHERMANAGER, OTHERMANAGER2, INFOTABLE)
}
LOAD_ORDER: tuple[str, ...] = tuple(TABLES)
CHILD_TABLES: tuple[str, ...] = LOAD_ORDER[1:]


def table(name: str) -> Table:
    """Look a table up by warehouse name, raw name or member-file stem, any case."""
    key = name.lower().removeprefix("raw_")
    if key not in TABLES:
        raise KeyError(f"unknown filing table {name!r}")
    return TABLES[key]
