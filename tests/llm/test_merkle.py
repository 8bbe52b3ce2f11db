"""Hash trees against a plain version that holds all leaves in a list."""

from __future__ import annotations

from hashlib import sha256
from zlib import crc32

import pytest

from classpulse.llm import merkle

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, root string, n long"


def digest(*parts) -> str:
    return sha256("".join(parts).encode()).hexdigest()


def leaf_of(row, text) -> str:
    values = [row["doc_id"], row["source"], row["lang"], row["n_chars"], text]
    return digest(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in values])


def climb(nodes: list[str]) -> tuple[str, list[list[tuple[list[str], list[str]]]]]:
    """Root of some nodes and the way up from each: the siblings before and after it, level by level."""
    ways, groups = [[] for _ in nodes], [[k] for k in range(len(nodes))]
    while len(nodes) > 1:
        above, joined = [], []
        for first in range(0, len(nodes), 3):
            run = nodes[first:first + 3]
            for k in range(len(run)):
                for leaf in groups[first + k]:
                    ways[leaf].append((run[:k], run[k + 1:]))
            above.append(digest(*run))
            joined.append(sum(groups[first:first + 3], []))
        nodes, groups = above, joined
    return nodes[0] if nodes else "", ways


def plain(rows: list[dict]) -> list[tuple]:
    sources = sorted({r["source"] for r in rows}, key=lambda s: (s is not None, (s or "").encode()))
    trees = []
    for source in sources:
        own = sorted((r for r in rows if r["source"] == source), key=lambda r: (r["doc_id"] is not None, r["doc_id"] or 0, leaf_of(r, r["text"])))
        trees.append((own, *climb([leaf_of(r, r["text"]) for r in own])))
    root, tops = climb([t[1] for t in trees])
    found = []
    for (own, subroot, ways), top in zip(trees, tops):
        for row, way in zip(own, ways):
            text, leaf = row["text"], leaf_of(row, row["text"])
            if row["doc_id"] is not None and crc32(str(row["doc_id"]).encode()) % 2 == 0 and text is not None:
                text = text.replace("\n", "")
            state, proof = leaf_of(row, text), []
            for before, after in way + top:
                state = digest(*before, state, *after)
                proof += before + after
            found.append((row["doc_id"], leaf, subroot, root, digest(*proof), state, state == root))
    return found


@pytest.mark.parametrize("sizes", [{}, {"a": 1}, {None: 4, "a": 1, "b": 3, "ä": 10, "": 2}, {"a": 740, "b": 729, "c": 28}])
def test_proofs_equal_a_plain_tree(spark, tmp_path, sizes):
    """Made-up documents of several sources, with nulls, equal ids and repeated rows."""
    rows = [{"doc_id": None if k == 3 else k * 7 % 1000, "text": [None, "", "a\nb", "é\n\n", "plain"][k % 5], "lang": None if k % 4 else "en",
             "source": source, "n_chars": k if k % 3 else None, "root": "x", "n": 5} for source, size in sizes.items() for k in range(size)]
    rows += rows[:2]
    spark.createDataFrame([tuple(r.values()) for r in rows], SCHEMA).repartition(5).write.parquet(f"{tmp_path}/documents.parquet")
    got = sorted(map(tuple, merkle.document_proofs(spark, str(tmp_path)).collect()), key=str)
    assert got == sorted(plain(rows), key=str)
    assert not rows or {row[-1] for row in got} == ({True} if len(rows) < 4 else {True, False})
