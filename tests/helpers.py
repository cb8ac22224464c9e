"""Small helpers shared by the tests."""

from __future__ import annotations

import glob
import os


def part_lines(folder: str) -> list[str]:
    """Lines of a written folder's part files, taken in file-name order."""
    lines: list[str] = []
    for path in sorted(glob.glob(os.path.join(folder, "part-*"))):
        with open(path, encoding="utf-8") as handle:
            lines.extend(handle.read().splitlines())
    return lines


def java_split(text: str) -> list[str]:
    """Python model of Java's ``text.split(",")``: trailing empty fields removed."""
    if text == "":
        return [""]
    parts = text.split(",")
    while parts and parts[-1] == "":
        parts.pop()
    return parts


# The census fixture, made up for the tests: a header and eight data rows,
# LF after every line.
CENSUS_CSV = (
    "age,workclass,relationship,capital_gain,native_country\n"
    "39,State-gov,Not-in-family,2000,United-States\n"
    "50,Private,Husband,0,United-States\n"
    "28,Private,Wife,500,Cuba\n"
    "28,Private,Wife,500,Cuba\n"
    "37,private,Wife,0,Cuba\n"
    "45,?,Unmarried,99999,?\n"
    "31,Private,Own-child,1000,United-States\n"
    "52,Self-emp-inc,Husband,0,India\n"
)
