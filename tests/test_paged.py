"""The paged reader over page files built by the tests."""

import json
from datetime import date, datetime

import pytest

from routehouse.sources.paged import read_paged, read_paged_windows, split_records


def test_records_split_only_at_line_feeds():
    # U+0085 and U+2028 are legal inside JSON text.
    assert split_records('{"a": "x\u0085y"}\n{"b": " "}\n', "lines") == ['{"a": "x\u0085y"}', '{"b": " "}']


def test_a_window_is_read_once_and_a_missing_page_is_an_error(spark, tmp_path):
    for day in ("2023-01-01", "2023-01-02"):
        for page in range(7):
            (tmp_path / f"{day}-{page * 2}").write_text("".join(f"{day} {page} {k}\n" for k in range(2)) if page < 5 else "")
    url = f"file://{tmp_path}/{{start}}-{{offset}}"
    got = read_paged(spark, url, readers=2, page_size=2, start="2023-01-02", end="2023-01-03").collect()
    assert sorted(r.record for r in got) == [f"2023-01-02 {page} {k}" for page in range(5) for k in range(2)]
    (tmp_path / "2023-01-02-4").unlink()
    with pytest.raises(Exception, match="2023-01-02-4|No such file"):
        read_paged(spark, url, readers=2, page_size=2, start="2023-01-02").collect()


def test_every_day_is_paged_to_its_end_with_texts_unchanged(spark, tmp_path):
    odd = ["two\nlines", "", "{broken", "\u2028"]  # made up: records no line format could carry
    served = {"2023-01-30": [odd[:2], odd[2:], []], "2023-01-31": [[]], "2023-02-01": [["x"], []]}
    for day, pages in served.items():
        for i, page in enumerate(pages):
            (tmp_path / f"{day}-{i * 2}").write_text(json.dumps(page))
    url = f"file://{tmp_path}/{{start}}-{{offset}}"
    got = read_paged_windows(spark, url, date(2023, 1, 30), date(2023, 2, 1), readers=2, page_size=2, fmt="json_strings")
    assert sorted(map(tuple, got.collect())) == [
        (datetime(2023, 1, 30), 0, 0, odd[0]), (datetime(2023, 1, 30), 0, 1, odd[1]),
        (datetime(2023, 1, 30), 2, 0, odd[2]), (datetime(2023, 1, 30), 2, 1, odd[3]), (datetime(2023, 2, 1), 0, 0, "x")]
    (tmp_path / "2023-01-31-0").unlink()
    with pytest.raises(Exception, match="2023-01-31-0|No such file"):
        read_paged_windows(spark, url, date(2023, 1, 30), date(2023, 2, 1), page_size=2, fmt="json_strings").collect()
