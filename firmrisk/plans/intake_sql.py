"""DuckDB reference query for the statements that `intake` parses from CSV export lines."""

from firmrisk.schema import STATEMENT_TYPES

_FIELD_PATTERN = '("(?:[^"]|"")*"|[^,"]*)'
_NUMBER_PATTERNS = {
    "bigint": "-?[0-9]+",
    "int": "-?[0-9]+",
    "double": "-?[0-9]+([.][0-9]+)?",
}
_INDEXED_FIELDS = [
    (f"texts[{index}]", name, dtype)
    for index, (name, dtype) in enumerate(STATEMENT_TYPES.items(), 1)
]

_TYPED_COLUMNS = ", ".join(
    (
        f"nullif({expr}, '') AS {name}"
        if dtype == "string"
        else f"try_cast(nullif({expr}, 'NaN') AS {dtype}) AS {name}"
    )
    for expr, name, dtype in _INDEXED_FIELDS
)
_NUMBERS_ARE_VALID = " AND ".join(
    f"({expr} IN ('', 'NaN') OR regexp_full_match({expr}, '{_NUMBER_PATTERNS[dtype]}') AND isfinite({name}::DOUBLE))"
    for expr, name, dtype in _INDEXED_FIELDS
    if dtype != "string"
)

EXPORTED_STATEMENTS = f"""
WITH split AS (
    SELECT line_id,
        [CASE WHEN field LIKE '"%' THEN replace(field[2:-2], '""', '"') ELSE field END
            FOR field IN regexp_extract_all(line_text || ',', '{_FIELD_PATTERN},', 1)] AS texts
    FROM export_lines WHERE regexp_full_match(line_text, '{_FIELD_PATTERN}(,{_FIELD_PATTERN}){{24}}')
)
SELECT line_id, {_TYPED_COLUMNS} FROM split WHERE {_NUMBERS_ARE_VALID}
"""
