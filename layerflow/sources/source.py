"""Source configuration for a flow: format, location, reader options and an optional schema."""

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql.types import StructType

from layerflow.errors import ConfigError
from layerflow.functions.scalars import ISO_FORMATS, TimeFormats

# Supported values of ``source_format``, in lower case.
FILE_FORMATS = ("csv", "json", "parquet")
BROKER_FORMATS = ("kafka", "eventhub")
NEW_FILES_FORMAT = "cloudfiles"
ARCHIVE_FORMATS = ("csv_lines", "json_lines", "messages")
ALL_FORMATS = (*FILE_FORMATS, *BROKER_FORMATS, NEW_FILES_FORMAT, *ARCHIVE_FORMATS)

RESCUED_DATA = "_rescued_data"

PARSE_MODES = ("PERMISSIVE", "DROPMALFORMED", "FAILFAST")

# Spark CSV and JSON reader options that layerflow's own decoder does not support.
_SPARK_ONLY_OPTIONS = """
    allowBackslashEscapingAnyCharacter allowComments allowNonNumericNumbers
    allowNumericLeadingZeros allowSingleQuotes allowUnquotedControlChars allowUnquotedFieldNames
    charToEscapeQuoteEscaping columnNameOfCorruptRecord dropFieldIfAllNull emptyValue locale
    nanValue negativeInf positiveInf prefersDecimal primitivesAsString samplingRatio
    singleVariantColumn timeZone unescapedQuoteHandling
""".split()


def _parse_declared_schema(ddl: str) -> StructType:
    return StructType.fromDDL(ddl) if ddl else StructType()


@dataclass(frozen=True)
class Source:
    """The input of a flow.

    ``format`` is one of the following (case-insensitive):

    - ``csv``, ``json``, ``parquet``: a directory of files, read in full.
    - ``cloudFiles``: only the files added since the last run; the ``cloudFiles.format`` option
      sets their file format.
    - ``kafka``, ``eventhub``: a message broker, with connection settings in ``details``.
    - ``csv_lines``, ``json_lines``, ``messages``: a Parquet archive with one row per text line or
      per message.

    ``options`` are passed to Spark's reader. Names are case-insensitive and the ``cloudFiles.``
    prefix is optional. The following options are specific to layerflow:

    - ``rescuedDataColumn``: the column that captures data that does not match the schema.
    - ``inferColumnTypes``: infer CSV column types instead of reading strings.
    - ``inferNestedTypes``: infer structs and arrays in JSON instead of keeping them as strings.
    - ``schemaHints``: column names and types that override inference.
    - ``schemaEvolutionMode``: ``addNewColumns`` extends the schema with columns from new files.
    - ``matchHeader``: match CSV fields to columns by each file's header, not by position.
    - ``strictParsing``: accept only values in the exact format required by their type.
    - ``originColumns``: comma-separated SQL expressions over ``file_name``, ``landed_at`` and
      the partition columns, added to each row.
    - ``folderColumns``: names and types of the source's ``name=value`` partition columns.

    ``files`` optionally restricts the read to a subset of the files at ``path``.
    """

    format: str
    path: str | None = None
    options: Mapping[str, str] = field(default_factory=dict)
    schema: StructType | None = None
    details: Mapping[str, str | None] = field(default_factory=dict)
    files: tuple[str, ...] = ()

    def __post_init__(self):
        if (
            self.stored_format not in (*FILE_FORMATS, *ARCHIVE_FORMATS)
            and not self.is_broker
        ):
            raise ConfigError(f"unsupported source format {self.stored_format!r}")
        if self._asks_for_decoding and self.content != "messages":
            is_positional_csv = self.content == "csv" and not self.matches_headers
            if self.content == "parquet" or (
                self.flag("multiLine") and not is_positional_csv
            ):
                raise ConfigError(
                    "layerflow's own decoding options need a record per line, "
                    "or multi-line CSV that is read by position under a declared schema"
                )
        if self.is_read_as_text or self.content == "messages":
            unsupported = [
                n
                for n in _SPARK_ONLY_OPTIONS
                if self.option(n, "false").lower() != "false"
            ]
            if unsupported:
                raise ConfigError(
                    f"layerflow decodes this source itself and cannot honour {unsupported}"
                )
            if self.parse_mode not in PARSE_MODES:
                raise ConfigError(
                    f"mode must be one of {PARSE_MODES}, not {self.parse_mode!r}"
                )

    @property
    def reader_options(self) -> dict[str, str]:
        """The options, with names lower-cased and the ``cloudFiles.`` prefix removed."""
        prefix = f"{NEW_FILES_FORMAT}."
        return {
            name.lower().removeprefix(prefix): value
            for name, value in self.options.items()
        }

    def option(self, name: str, default: str | None = None) -> str | None:
        return self.reader_options.get(name.lower(), default)

    def flag(self, name: str) -> bool:
        return self.option(name, "").lower() == "true"

    @property
    def is_broker(self) -> bool:
        return self.format.lower() in BROKER_FORMATS

    @property
    def is_incremental(self) -> bool:
        """Whether each run reads only data that previous runs have not processed."""
        return self.is_broker or self.format.lower() == NEW_FILES_FORMAT

    @property
    def stored_format(self) -> str:
        """The format of the data at ``path``, whether it is read in full or incrementally."""
        if self.format.lower() == NEW_FILES_FORMAT:
            return self.option("format", "").lower()
        return self.format.lower()

    @property
    def is_archive(self) -> bool:
        return self.stored_format in ARCHIVE_FORMATS

    @property
    def is_stored_as_parquet(self) -> bool:
        return self.is_archive or self.stored_format == "parquet"

    @property
    def content(self) -> str:
        """The record format: 'csv', 'json', 'parquet' or 'messages'."""
        return (
            "messages" if self.is_broker else self.stored_format.removesuffix("_lines")
        )

    @property
    def _asks_for_decoding(self) -> bool:
        flags = map(self.flag, ("matchHeader", "strictParsing"))
        return any([self.rescued_column, self.option("schemaHints"), *flags])

    @property
    def parse_mode(self) -> str:
        return self.option("mode", "PERMISSIVE").upper()

    @property
    def infers_types(self) -> bool:
        return self.flag("inferColumnTypes") or self.flag("inferSchema")

    @property
    def is_read_as_text(self) -> bool:
        """Whether layerflow decodes the files instead of Spark's built-in reader for the format."""
        is_line_based = (self.is_archive or self.is_incremental) and not self.flag(
            "multiLine"
        )
        return self.content in ("csv", "json") and (
            self._asks_for_decoding or is_line_based
        )

    @property
    def matches_headers(self) -> bool:
        """Whether CSV that is read as text takes its field names from the file headers."""
        uses_header_names = (
            self.schema is None or self.evolves or self.flag("matchHeader")
        )
        return self.content == "csv" and uses_header_names

    @property
    def evolves(self) -> bool:
        return self.option("schemaEvolutionMode", "").lower() == "addnewcolumns"

    @property
    def rescued_column(self) -> str | None:
        """The rescued data column. A schema inferred from only the first files always needs one."""
        is_text = self.content in ("csv", "json") and not self.flag("multiLine")
        is_schema_inferred = is_text and self.is_incremental and self.schema is None
        return self.option(
            "rescuedDataColumn", RESCUED_DATA if is_schema_inferred else None
        )

    @property
    def origin_columns(self) -> list[str]:
        return [
            expr for expr in self.option("originColumns", "").split(",") if expr.strip()
        ]

    @property
    def folder_columns(self) -> StructType:
        return _parse_declared_schema(self.option("folderColumns", ""))

    @property
    def schema_hints(self) -> StructType:
        hints = self.option("schemaHints", "")
        return _parse_declared_schema(hints.lower() if self.content == "csv" else hints)

    @property
    def time_formats(self) -> TimeFormats:
        timestamp_format = self.option("timestampNTZFormat") or self.option(
            "timestampFormat"
        )
        return TimeFormats(
            timestamp_format, self.option("dateFormat", ISO_FORMATS.date)
        )
