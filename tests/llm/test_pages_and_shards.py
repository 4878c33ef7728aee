"""Page layouts and copies of texts that once went wrong.

All pages and texts are made up for these tests.
"""

from __future__ import annotations

from collections import defaultdict

import pytest

from cartlens.llm import queries
from cartlens.llm.html_text import main_text

_TEXT = "<p>A long first paragraph, with commas, and more words. It goes on.</p><p>A second one, of about the same length, follows it here.</p>"
_LINES = "A long first paragraph, with commas, and more words. It goes on.\nA second one, of about the same length, follows it here."


@pytest.mark.parametrize(
    ("page", "text"),
    [
        (f"<body><form id='aspnetForm' action='/'><div class='nav'><a>Home</a></div><div>{_TEXT}</div><button>Go</button></form></body>", _LINES),
        (f"<article><header><h1>Title</h1></header>{_TEXT}<footer>By me</footer></article>", f"Title\n{_LINES}"),
        (f"<header><h1>Site</h1></header><div>{_TEXT}<form><p>Your mail, please.</p><input></form></div>", _LINES),
        (f"<article>{_TEXT}<form><label>Search here</label></form></article>", _LINES),
        (f"<form><p>Log in, or sign up.</p></form><main>{_TEXT}</main>", _LINES),
    ],
)
def test_forms_and_headers(page, text):
    assert main_text(page) == text


def test_copies_share_a_shard(spark, tmp_path):
    rows = [(i, " ".join(str(i * j % 97) for j in range(1 + i % 40)), f"l{i % 3}", f"s{i % 5}") for i in range(400)]
    rows += [(1000 + i, f"copied text {i % 20}", None if i % 4 == 0 else f"l{i % 3}", f"s{i % 7}") for i in range(120)]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string").write.parquet(f"{tmp_path}/documents.parquet")
    found = queries.document_shards(spark, str(tmp_path)).collect()
    texts, sizes, placed = {row[0]: row[1] for row in rows}, defaultdict(int), defaultdict(set)
    for row in found:
        sizes[row["shard"]] += row["size"]
        placed[texts[row["doc_id"]]].add(row["shard"])
    assert len(found) == len(rows) and max(sizes.values()) < 1.1 * min(sizes.values())
    assert sum(len(shards) > 1 for shards in placed.values()) <= 7  # one for each cut
