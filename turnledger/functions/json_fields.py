"""Extract typed fields from the event log's three JSON columns.

Several agent frameworks write to the log, so the same field can appear under different keys and
documents can be truncated. All jobs share these parsing rules:

* A document yields no fields unless it is a fully valid JSON object. For duplicate keys, the last
  value is used; extracting fields enables ``ALLOW_DUPLICATE_KEYS_CONF`` on the session.
* A *value* is a decoded string, or a number or boolean as text. Objects and arrays yield null.
* An *integer* is a quoted or unquoted digit sequence with an optional minus sign that fits in 64 bits.
* *JSON text* is canonical: compact, with sorted keys and no trailing fractional zeros, so equivalent
  payloads compare equal regardless of formatting. JSON null is treated as missing.

Parsing dominates the cost of nearly every job, so each document is parsed once, using ``from_json``
with a schema pruned to the requested keys. Expressions are built as SQL strings so that both
catalog views and DataFrames can use them.
"""

from collections.abc import Callable, Collection, Iterable, Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from turnledger.functions.json_shield import escape_json_sql, unescape_json_sql

ALLOW_DUPLICATE_KEYS_CONF = "spark.sql.variant.allowDuplicateKeys"

# The wrapper object's only key, and the substrings that indicate a document may contain that key.
_SENTINEL = "~"
_SENTINEL_ENCODINGS = ('"~"', r'"\u007')
# String length is unrestricted. Nesting depth is capped because Spark traverses payloads recursively.
_STRICT_JSON_OPTIONS = (
    "map('allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false',"
    " 'maxStringLen', '2147483647', 'maxNumLen', '2147483647', 'maxNestingDepth', '2000',"
    " 'columnNameOfCorruptRecord', 'fault')"
)


def value_sql(node: str) -> str:
    """Build SQL that casts a scalar variant to a string. A leading bracket is accepted only for JSON strings."""
    text = f"CAST({node} AS STRING)"
    string_only = f"CAST(try_cast({node} AS BINARY) AS STRING)"
    # "[" and "{" differ by one bit. A single comparison keeps wide projections small enough for codegen.
    return f"IF((ascii({text}) | 32) = {ord('{')}, {string_only}, {text})"


def json_text_sql(node: str) -> str:
    """Build SQL that serializes a variant to canonical JSON text."""
    return f"IF(is_variant_null({node}), NULL, to_json({node}))"


def integer_sql(text: str) -> str:
    """Build SQL that parses a string as BIGINT. A plain cast would also accept whitespace and a plus sign."""
    return rf"IF({text} RLIKE r'\A-?[0-9]+\z', try_cast({text} AS BIGINT), NULL)"


def document_text_sql(document: str) -> str:
    """Build SQL that converts an entire valid document to canonical JSON text."""
    return (
        rf"IF({document} RLIKE r'\A\s*null', NULL, to_json(try_parse_json({document})))"
    )


@dataclass(frozen=True)
class Field:
    """A field extracted from the first of ``paths`` in ``document`` for which ``read`` is not null.

    If ``paths`` is empty, ``read`` is applied to the entire document, provided it is valid JSON.
    """

    document: str
    read: Callable[[str], str]
    paths: tuple[str, ...] = ()


FIELDS = {
    "model": Field("attributes", value_sql, ("model_version",)),
    "root_agent": Field("attributes", value_sql, ("root_agent_name",)),
    "user_timezone": Field(
        "attributes", value_sql, ("session_metadata.state.state.user:timezone",)
    ),
    "prompt_tokens": Field(
        "attributes", integer_sql, ("usage_metadata.prompt_token_count",)
    ),
    "completion_tokens": Field(
        "attributes", integer_sql, ("usage_metadata.candidates_token_count",)
    ),
    "total_tokens": Field(
        "attributes", integer_sql, ("usage_metadata.total_token_count",)
    ),
    "total_ms": Field("latency_ms", integer_sql, ("total_ms",)),
    "ttft_ms": Field("latency_ms", integer_sql, ("time_to_first_token_ms",)),
    "tool_name": Field("content", value_sql, ("tool",)),
    "user_text": Field("content", value_sql, ("text", "text_summary")),
    "text_summary": Field("content", value_sql, ("text_summary",)),
    "answer_text": Field("content", value_sql, ("response.text", "response", "text")),
    "prompt_json": Field("content", json_text_sql, ("prompt", "request.prompt")),
    "own_prompt_json": Field("content", json_text_sql, ("prompt",)),
    "response_json": Field("content", json_text_sql, ("response",)),
    "input_args": Field(
        "content", json_text_sql, ("args", "arguments", "parameters", "input")
    ),
    "output_result": Field("content", json_text_sql, ("result", "response", "output")),
    "content_json": Field("content", document_text_sql),
}


class _JsonColumnParser:
    """Builds the SQL to parse and validate one JSON column and extract its fields.

    Spark ignores input after the first complete value and returns partial results on parse errors. Each
    document is therefore wrapped in an array and accepted only if it is a single value followed by the sentinel.
    """

    def __init__(self, column: str, fields: Collection[Field]):
        self._source = column
        self._column = f"_text_{column}"
        self._is_shielded = any(
            field.read in (json_text_sql, document_text_sql) for field in fields
        )
        self._wrapper = f"_wrapper_{column}"
        self._body = f"_body_{column}"
        self._needs_whole = not all(field.paths for field in fields)
        # Read integers as strings to distinguish 12.0 from 12.
        path_types = {
            path: "STRING" if field.read is integer_sql else "VARIANT"
            for field in fields
            for path in field.paths
        }
        self._leaves = {
            path: data_type
            for path, data_type in path_types.items()
            if not any(path.startswith(f"{parent}.") for parent in path_types)
        }

    def prepare(self) -> str:
        return f"{escape_json_sql(self._source) if self._is_shielded else self._source} AS {self._column}"

    def parse(self) -> str:
        """Build SQL that returns the parsed wrapper, or null if the document is invalid.

        A corrupt record can mean a syntax error or just a type mismatch. Only those rows, and rows that
        could collide with the sentinel, are reparsed, using the document's hash as the sentinel.
        """
        schema = f"`{_SENTINEL}` ARRAY<{_build_struct_type(self._leaves | {_SENTINEL: 'BOOLEAN'})}>, fault STRING"
        wrapped = f"""concat('{{"{_SENTINEL}":[', {self._column}, ',{{"{_SENTINEL}":true}}]}}')"""
        typed = f"from_json(IF({self._worth_parsing()}, {wrapped}, NULL), '{schema}', {_STRICT_JSON_OPTIONS})"
        untyped = f"try_parse_json(concat('[', {self._column}, ',', xxhash64({self._column}), ']'))"
        is_valid = (
            f"IF(wrapper IS NULL, false, IF(wrapper.fault IS NULL AND NOT ({self._contains(_SENTINEL_ENCODINGS)}),"
            f" get(wrapper.`{_SENTINEL}`, 1).`{_SENTINEL}`,"
            f" try_variant_get({untyped}, '$[1]', 'bigint') = xxhash64({self._column})))"
        )
        return (
            f"get(filter(array({typed}), wrapper -> {is_valid}), 0) AS {self._wrapper}"
        )

    def _worth_parsing(self) -> str:
        """Build a prefilter that skips documents with no requested key and no escape that could encode one."""
        if self._needs_whole:
            return "true"
        quoted_keys = sorted({f'"{path.partition(".")[0]}"' for path in self._leaves})
        return self._contains([*quoted_keys, r"\u00"])

    def _contains(self, substrings: Iterable[str]) -> str:
        return " OR ".join(
            f"contains({self._column}, r'{substring}')" for substring in substrings
        )

    def unwrap(self) -> str:
        return f"get({self._wrapper}.`{_SENTINEL}`, 0) AS {self._body}"

    def extract(self, name: str, field: Field) -> str:
        if not field.paths:
            return f"IF({self._wrapper} IS NULL, NULL, {field.read(self._column)}) AS _read_{name}"
        return f"coalesce({', '.join(field.read(self._node(path)) for path in field.paths)}) AS _read_{name}"

    def finish(self, name: str, field: Field) -> str:
        is_text = field.read in (value_sql, json_text_sql, document_text_sql)
        return f"{unescape_json_sql(f'_read_{name}') if self._is_shielded and is_text else f'_read_{name}'} AS {name}"

    def _node(self, path: str) -> str:
        leaf = next(leaf for leaf in self._leaves if f"{path}.".startswith(f"{leaf}."))
        node = self._body + "".join(f".`{key}`" for key in leaf.split("."))
        return (
            node
            if leaf == path
            else f"variant_get({node}, '${path.removeprefix(leaf)}')"
        )


def _build_struct_type(leaf_types: Mapping[str, str]) -> str:
    """Build the DDL for a nested STRUCT from dotted paths and their types."""
    children: dict[str, dict[str, str]] = {}
    for path, data_type in leaf_types.items():
        key, _, subpath = path.partition(".")
        children.setdefault(key, {})[subpath] = data_type
    members = (
        f"`{key}`: {subtree.get('') or _build_struct_type(subtree)}"
        for key, subtree in children.items()
    )
    return f"STRUCT<{', '.join(members)}>"


def _build_projections(fields: Mapping[str, Field]) -> tuple[list[str], ...]:
    """Build projections to apply in order. Each depends on the earlier ones, and the last outputs the fields."""
    parsers = {
        column: _JsonColumnParser(
            column, [field for field in fields.values() if field.document == column]
        )
        for column in sorted({field.document for field in fields.values()})
    }
    return (
        [parser.prepare() for parser in parsers.values()],
        [parser.parse() for parser in parsers.values()],
        [parser.unwrap() for parser in parsers.values()],
        [
            parsers[field.document].extract(name, field)
            for name, field in fields.items()
        ],
        [parsers[field.document].finish(name, field) for name, field in fields.items()],
    )


def extract_fields(df: DataFrame, fields: Mapping[str, Field]) -> DataFrame:
    """Add one column for each field."""
    if not fields:
        return df
    df.sparkSession.conf.set(ALLOW_DUPLICATE_KEYS_CONF, "true")
    *projections, field_exprs = _build_projections(fields)
    input_columns = [f"`{column}`" for column in df.columns]
    for projection in projections:
        df = df.selectExpr("*", *projection)
    return df.selectExpr(*input_columns, *field_exprs)


def with_fields(events: DataFrame, *names: str) -> DataFrame:
    """Add the named ``FIELDS`` to events, skipping columns that already exist (e.g. in the daily layer)."""
    return extract_fields(
        events, {name: FIELDS[name] for name in names if name not in events.columns}
    )


def with_fields_sql(relation: str, names: Iterable[str]) -> str:
    """Build a subquery that adds the named ``FIELDS`` to ``relation``."""
    for projection in _build_projections({name: FIELDS[name] for name in names}):
        relation = f"(SELECT {', '.join(['*', *projection])} FROM {relation})"
    return relation


def prevent_filter_pushdown(df: DataFrame, *names: str) -> DataFrame:
    """Add a pushdown barrier so downstream filters do not recompute the named columns.

    Spark pushes a filter below a projection by inlining the column's expression, which would
    reparse every document. It cannot push a filter below the generator that produces the column.
    """
    other_columns = [column for column in df.columns if column not in names]
    return df.select(*other_columns, expr(f"inline(array(struct({', '.join(names)})))"))


def filter_not_null(df: DataFrame, *names: str) -> DataFrame:
    """Return the rows where all of the named fields are non-null."""
    return prevent_filter_pushdown(df, *names).filter(
        " AND ".join(f"{name} IS NOT NULL" for name in names)
    )
