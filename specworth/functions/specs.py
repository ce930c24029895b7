"""SQL expressions that parse specification strings into numbers in standard units."""

# Matches a complete run of digits with an optional decimal part.
_NUMBER_PATTERN = r"(?<![0-9])([0-9]++(?:\.[0-9]++)?)"
_RESOLUTION_PATTERN = r"(?<![0-9])([0-9]{3,5})[x×]([0-9]{3,5})(?![0-9])"

_KILOGRAMS_PER_POUND = 0.45359237


def _extract_number(pattern: str, group: int = 1, text: str = "text") -> str:
    return f"try_cast(regexp_extract({text}, r'{pattern}', {group}) AS DOUBLE)"


def _extract_gigabytes(suffix_pattern: str = "") -> str:
    pattern = f"{_NUMBER_PATTERN} *+([gt])b{suffix_pattern}"
    sizes, units = (
        f"regexp_extract_all(text, r'{pattern}', {group})" for group in (1, 2)
    )
    sizes_gb = f"zip_with({sizes}, {units}, (size, unit) -> double(size) * IF(unit = 't', 1000, 1))"
    return (
        f"aggregate({sizes_gb}, double(NULL), (so_far, size) -> nvl(so_far, 0) + size)"
    )


def _extract_kilograms() -> str:
    pattern = f"{_NUMBER_PATTERN} *+(kg|lb)"
    unit = f"regexp_extract(text, r'{pattern}', 2)"
    return f"{_extract_number(pattern)} * IF({unit} = 'lb', {_KILOGRAMS_PER_POUND}D, 1)"


# Source column -> {output column: SQL}. The SQL reads ``text``, the source column lowercased and
# normalized to Unicode NFKC.
SPEC_EXPRESSIONS = {
    "inches": {
        "screen_inches": _extract_number(
            _NUMBER_PATTERN, text="replace(text, ',', '.')"
        )
    },
    "screen_resolution": {
        "width_px": _extract_number(_RESOLUTION_PATTERN, 1),
        "height_px": _extract_number(_RESOLUTION_PATTERN, 2),
    },
    "cpu": {"cpu_ghz": _extract_number(f"{_NUMBER_PATTERN} *+ghz")},
    "ram": {"ram_gb": _extract_gigabytes()},
    "memory": {
        "storage_gb": _extract_gigabytes(),
        "ssd_gb": f"nvl2({_extract_gigabytes()}, nvl({_extract_gigabytes(' *+ssd')}, 0), NULL)",
    },
    "weight": {"weight_kg": _extract_kilograms()},
}
INTEGER_SPEC_COLUMNS = ("width_px", "height_px")
