"""Text rules: null tokens, place-name keys, file-name tokens and display labels.

All rules are native Spark expressions (``upper``, ``translate``, ``replace``,
``regexp_replace``) so they stay inside whole-stage code generation.
"""

from __future__ import annotations

import unicodedata
from functools import lru_cache

from pyspark.sql import Column
from pyspark.sql import functions as F

# Cell texts that count as missing in delivered files.
NULL_TOKENS = ("", "NA", "N/A", "n/a", "null", "NULL", "None", "NaN", "nan", "#N/A", "<NA>")

# Characters whose ASCII form is more than one letter or is not given by Unicode
# decomposition: ligatures, sharp s, letters with strokes, and the typographic
# apostrophes, which become a straight apostrophe.
SPECIAL_ASCII = {
    "Œ": "OE", "œ": "oe", "Æ": "AE", "æ": "ae", "ß": "SS", "ẞ": "SS",
    "Ø": "O", "ø": "o", "Đ": "D", "đ": "d", "Ð": "D", "ð": "d", "Ł": "L", "ł": "l",
    "Þ": "TH", "þ": "th", "’": "'", "‘": "'", "ʼ": "'",
}

# Medium token of a delivered file name -> label used in the raw medium column.
MEDIUM_LABELS = {"soil": "Sol", "water": "Eau"}

# Raw medium label -> English label shown in the analysis.
ENGLISH_MEDIUM = {"Sol": "Soil", "sol": "Soil", "Eau": "Water", "eau": "Water"}


# Accents typed as characters of their own after the letter.
COMBINING_MARKS = r"[\x{0300}-\x{036F}]"


def _latin_ranges():
    # Latin-1 Supplement, Latin Extended-A and -B, and Latin Extended Additional.
    return [*range(0x00C0, 0x0250), *range(0x1E00, 0x1F00)]


@lru_cache(maxsize=None)
def transliteration_tables() -> tuple[tuple[tuple[str, str], ...], str, str]:
    """(multi-character replacements, translate-from, translate-to).

    Derived by rule: a letter whose canonical decomposition starts with one ASCII
    letter maps to that letter; the special cases above are replaced first.
    """
    multi = tuple(sorted(SPECIAL_ASCII.items()))
    src, dst = [], []
    for cp in _latin_ranges():
        ch = chr(cp)
        if ch in SPECIAL_ASCII:
            continue
        base = unicodedata.normalize("NFKD", ch).encode("ascii", "ignore").decode("ascii")
        if len(base) == 1:
            src.append(ch)
            dst.append(base)
    return multi, "".join(src), "".join(dst)


def to_ascii(col: Column) -> Column:
    """Transliterate Latin letters to ASCII: accents dropped, Œ->OE, Æ->AE, ß->SS, ’->'."""
    multi, src, dst = transliteration_tables()
    out = col
    for ch, rep in multi:
        out = F.replace(out, F.lit(ch), F.lit(rep))
    return F.regexp_replace(F.translate(out, src, dst), COMBINING_MARKS, "")


def null_tokens_to_null(col: Column) -> Column:
    """A cell exactly equal to a null token becomes null; everything else is kept as is."""
    return F.when(col.isin(*NULL_TOKENS), F.lit(None).cast("string")).otherwise(col)


def commune_key(col: Column) -> Column:
    """Join key of a place name: upper case, ASCII, leading ``L'`` removed, no trimming."""
    return F.regexp_replace(to_ascii(F.upper(col)), r"^L'", "")


@lru_cache(maxsize=None)
def _decomposition_table() -> tuple[str, str]:
    """Letters whose canonical decomposition keeps exactly one ASCII character."""
    src, dst = [], []
    for cp in [*range(0x00A0, 0x0250), *range(0x1E00, 0x1F00)]:
        ch = chr(cp)
        base = unicodedata.normalize("NFD", ch).encode("ascii", "ignore").decode("ascii")
        if len(base) == 1 and base != ch:
            src.append(ch)
            dst.append(base)
    return "".join(src), "".join(dst)


def display_key(col: Column) -> Column:
    """Display name key: canonical decomposition (accents split off), every non-ASCII character dropped
    (so Œ and ’ vanish), lower case, ``-`` -> space, outer white space removed;
    ``''`` for null.
    """
    src, dst = _decomposition_table()
    ascii_only = F.regexp_replace(F.translate(col, src, dst), r"[^\x00-\x7F]", "")
    spaced = F.replace(F.lower(ascii_only), F.lit("-"), F.lit(" "))
    return F.coalesce(F.regexp_replace(spaced, r"^\s+|\s+$", ""), F.lit(""))


def name_token(col: Column, index: int, sep: str = "_") -> Column:
    """The ``index``-th (from 1) ``sep``-separated token of a file or table name."""
    return F.split_part(col, F.lit(sep), F.lit(index))


def medium_label(token: Column) -> Column:
    """Raw medium label from a file-name token: soil -> Sol, water -> Eau, other tokens kept."""
    out = token
    for key, value in MEDIUM_LABELS.items():
        out = F.when(token == key, F.lit(value)).otherwise(out)
    return out


def english_medium(col: Column) -> Column:
    """Sol/sol -> Soil, Eau/eau -> Water, any other value unchanged."""
    out = col
    for key, value in ENGLISH_MEDIUM.items():
        out = F.when(col == key, F.lit(value)).otherwise(out)
    return out


def trimmed(col: Column) -> Column:
    """Leading and trailing white space removed (not only blanks)."""
    return F.regexp_replace(col, r"(?U)^\s+|\s+$", "")


def axis_label(unit: Column) -> Column:
    """Axis label of a unit text by ordered substring rules; ``Radioactivity`` without a unit."""
    low = F.lower(unit)
    return (
        F.when(unit.isNull(), F.lit("Radioactivity"))
        .when(low.contains("nanoseivert") | low.contains("nsv"), F.lit("Gamma dose (nSv/h)"))
        .when(low.contains("par litre"), F.lit("Radioactivity (Bq/L)"))
        .when(low.contains("par kg"), F.lit("Radioactivity (Bq/kg)"))
        .otherwise(F.concat(F.lit("Radioactivity ("), unit, F.lit(")")))
    )
