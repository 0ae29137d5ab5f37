"""DuckDB expression builders shared by the reference SQL modules."""


def as_id(expr: str) -> str:
    """Return SQL that parses a string as a BIGINT ID, or NULL if it is invalid."""
    return (
        rf"TRY_CAST(regexp_extract({expr}, '^ *([0-9]{{1,18}})(\.0)? *$', 1) AS BIGINT)"
    )


def as_number(expr: str) -> str:
    """Return SQL that parses a decimal string as a finite DOUBLE, or NULL if it is invalid."""
    decimal_pattern = r" *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *"
    cast_expr = f"TRY_CAST({expr} AS DOUBLE)"
    return f"if(regexp_full_match({expr}, '{decimal_pattern}') AND isfinite({cast_expr}), {cast_expr}, NULL)"


def snap_to_zero(expr: str) -> str:
    """Return SQL that replaces values with a magnitude below 1e-9 with 0."""
    return f"CASE WHEN abs({expr}) < 1e-9 THEN 0 ELSE {expr} END"


def seconds(start: str, end: str) -> str:
    """Return SQL for the number of whole seconds between two timestamps."""
    return f"(epoch_us({end}) - epoch_us({start})) // 1000000"
