"""Barcode cleaning and parsing.

Scanners send codes with a four-character prefix that names the kind of object:

    SBDG badge (a user id follows)   SLTR tray   HSLD slide   LOCN location   HBLK block

Block codes read ``HBLK{accession}_{part}_{block}`` and slide codes
``HSLD{accession}_{part}_{block}.{stain instance}.{slide instance}``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Barcode prefixes and the kind of scan each one names.
PREFIX_KINDS = {"SBDG": "badge", "SLTR": "tray", "HSLD": "slide", "LOCN": "location", "HBLK": "block"}


def clean_code(col: Column) -> Column:
    """Surrounding white space (carriage returns included) removed, upper-cased."""
    return F.upper(F.regexp_replace(col, r"^\s+|\s+$", ""))


def code_kind(code: Column) -> Column:
    prefix = F.substring(code, 1, 4)
    expr = F.lit("unknown")
    for p, kind in reversed(list(PREFIX_KINDS.items())):
        expr = F.when(prefix == p, F.lit(kind)).otherwise(expr)
    return F.when(code.isNull(), F.lit("unknown")).otherwise(expr)


def split_case_part_block(code: Column) -> tuple[Column, Column, Column]:
    """Accession, part and block designators of a block or slide code (NULL if malformed).

    After the prefix: accession runs to the first '_', part to the second '_', and the
    block designator to the first '.' or the end.
    """
    body = F.substring(code, 5, 1 << 20)
    first = F.instr(body, "_")
    rest = F.substring(body, first + 1, 1 << 20)
    second = F.instr(rest, "_")
    tail = F.substring(rest, second + 1, 1 << 20)
    dot = F.instr(tail, ".")
    accession = F.when(first > 0, F.substring(body, 1, first - 1))
    part = F.when((first > 0) & (second > 0), F.substring(rest, 1, second - 1))
    block = F.when(
        (first > 0) & (second > 0),
        F.when(dot > 0, F.substring(tail, 1, dot - 1)).otherwise(tail),
    )
    return accession, part, block


def block_barcode(accession: Column, part: Column, block: Column) -> Column:
    """``HBLK{accession}_{part}_{block}``; NULL when any part is NULL."""
    return F.concat(F.lit("HBLK"), accession, F.lit("_"), part, F.lit("_"), block)
