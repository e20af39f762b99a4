"""Category labels give the flags a direct reading of the labelling rules gives."""

from __future__ import annotations

import re

from rosterkit import jobs
from tests.conftest import data_dir


def tiers(label: str) -> tuple[int, int, int]:
    if "全カテ" in label:
        return 1, 1, 1
    return tuple(int(w in label) for w in ("アンダー", "ミドル", "トップ"))


def grades(label: str) -> set[int]:
    if "全カテ" in label:
        return set()
    found: set[int] = set()
    for piece in label.split("+"):
        if "TO応援" in piece or "年" not in piece:
            continue
        digits = [int(d) for d in re.findall(r"[0-9]", piece)]
        if not digits:
            continue
        if "以上" in piece:
            n = int(re.search(r"([0-9])[^0-9]*以上", piece).group(1))
            found |= set(range(n, 7)) if 1 <= n <= 6 else set()
        elif "以下" in piece:
            n = int(re.search(r"([0-9])[^0-9]*以下", piece).group(1))
            found |= set(range(1, n + 1)) if 1 <= n <= 6 else set()
        elif re.search(r"[0-9][~〜～][0-9]", piece):
            a, b = map(int, re.search(r"([0-9])[~〜～]([0-9])", piece).groups())
            found |= set(range(a, b + 1)) if b <= 6 else set()
        else:
            found |= {d for d in digits if 1 <= d <= 6}
    return found


def test_grade_flags_match_direct_reading(spark):
    for folder in ("sf0.001", "odd"):
        for row in jobs.label_grade_flags(spark, data_dir(folder)).collect():
            got = {g for g in range(1, 7) if row[f"g{g}"]}
            assert got == grades(row.label), row.label


def test_tier_flags_match_direct_reading(spark):
    for row in jobs.label_tier_flags(spark, data_dir("odd")).collect():
        assert (row.und, row.mid, row.top) == tiers(row.label), row.label
