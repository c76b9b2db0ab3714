"""Escape JSON content that would not round-trip through Spark's parser.

Spark rounds integers longer than 38 digits, converts numbers that overflow a double to "Infinity", and
sorts keys by UTF-16 code unit, which puts U+E000 to U+FFFF after supplementary characters. In the few affected
documents, these numbers are quoted and these characters are prefixed so they sort in code point order. Both
use U+D7FF as the escape marker. The marker is itself escaped, so ``unescape_json_sql`` is an exact inverse.
"""

_ESCAPE_MARKER = "\ud7ff"
_HIGH_BMP_CHAR_PATTERN = r"[\uD7FF\uE000-\uFFFF]|\\u(?:[efEF]|[dD]7[fF]{2})"
_UNESCAPED_PREFIX_PATTERN = r"(?<!\\)((?:\\\\)*+)"

_JSON_STRING_PATTERN = r'"(?:[^"\\]++|\\.)*+"'
_OVERSIZED_NUMBER_PATTERN = (
    r"[1-9]\d{38,}+|(?:0|[1-9]\d*+)(?:\.\d++)?[eE]\+?0*+(?:[3-9]\d\d|\d{4,})"
)
_OVERSIZED_VALUE_PATTERN = (
    rf"(?<![^\s:,\[])-?(?:{_OVERSIZED_NUMBER_PATTERN})(?=\s*+(?:[,\]}}]|\z))"
)

# Fast prefilter for both cases. The leading character class lets the regex skip other characters cheaply.
_MAY_NEED_ESCAPING_PATTERN = (
    r"[0-9\\\uD7FF\uE000-\uFFFF](?:\d{38}|[eE]\+?\d{3}|u[efEF]|u[dD]7|(?<![0-9\\]))"
)


def escape_json_sql(document: str) -> str:
    """Build SQL that escapes a document for lossless parsing without changing whether it is valid JSON."""
    escaped = f"regexp_replace({document}, r'{_UNESCAPED_PREFIX_PATTERN}({_HIGH_BMP_CHAR_PATTERN})', '$1{_ESCAPE_MARKER}$2')"
    number_pattern = rf'\G((?:{_JSON_STRING_PATTERN}|(?!{_OVERSIZED_VALUE_PATTERN})[^"])*+)({_OVERSIZED_VALUE_PATTERN})'
    quoted = (
        f"""regexp_replace({escaped}, r'{number_pattern}', '$1"{_ESCAPE_MARKER}#$2"')"""
    )
    return f"IF({document} RLIKE r'{_MAY_NEED_ESCAPING_PATTERN}', {quoted}, {document})"


def unescape_json_sql(text: str) -> str:
    """Build SQL that restores a value or JSON text extracted from an escaped document."""
    restored = f"""regexp_replace({text}, r'"?{_ESCAPE_MARKER}#([^"]*+)"?|{_ESCAPE_MARKER}(.)', '$1$2')"""
    return f"IF(contains({text}, '{_ESCAPE_MARKER}'), {restored}, {text})"
