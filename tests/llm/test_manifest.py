"""Merkle proofs against a plain tree in Python."""

from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from fareflow.llm.manifest import fold_proof, proof_digest, prove_records, record_digest


def _hash(*digests):
    return sha256("".join(digests).encode()).hexdigest()


def _tree(leaves, fanout):
    """Root, and the siblings (before, after) of every leaf up to it."""
    proofs, level, places = [[] for _ in leaves], leaves, list(range(len(leaves)))
    while len(level) > 1:
        runs = [level[at : at + fanout] for at in range(0, len(level), fanout)]
        for leaf, place in enumerate(places):
            run, slot = runs[place // fanout], place % fanout
            proofs[leaf].append(("".join(run[:slot]), "".join(run[slot + 1 :])))
        level, places = [_hash(*run) for run in runs], [place // fanout for place in places]
    return level[0], proofs


def _leaf(*values):
    return _hash(*("-" if value is None else f"{len(str(value).encode())}:{value}" for value in values))


@pytest.mark.parametrize("fanout", [2, 3, 20])
def test_proofs_match_a_plain_tree(spark, fanout):
    sizes = {None: 3, "": 1, "aé": 37, "z": 90, "b": 2, "c": 17}
    rows = [(at * 7 % size if at else None, group, f"é{at}", "proof", "up") for group, size in sizes.items() for at in range(size)]
    rows += [rows[5], rows[5], rows[0]]
    frame = spark.createDataFrame(rows, "id bigint, tree string, text string, proof string, place string").repartition(5)
    leaves = frame.withColumn("leaf", record_digest(F.col("id"), F.col("text")))
    proven = prove_records(leaves, "tree", "id", "leaf", fanout)
    assert proven.columns == ["id", "tree", "text", "place", "leaf", "subroot", "root", "proof"]
    columns = [fold_proof(F.col("leaf"), F.col("proof")).alias("folded"), proof_digest(F.col("proof")).alias("digest")]
    found = proven.select("*", *columns).collect()

    groups = {}
    for row_id, group, text, *_ in rows:
        groups.setdefault(group, []).append(((row_id is not None, row_id), _leaf(row_id, text)))
    ordered = sorted(groups, key=lambda group: (group is not None, (group or "").encode()))
    leaves = {group: [leaf for _, leaf in sorted(groups[group])] for group in ordered}
    trees = {group: _tree(leaves[group], fanout) for group in ordered}
    root, upper = _tree([trees[group][0] for group in ordered], fanout)
    wanted = []
    for at, group in enumerate(ordered):
        subroot, proofs = trees[group]
        wanted += [(leaf, subroot, root, tuple(own + upper[at])) for leaf, own in zip(leaves[group], proofs, strict=True)]
    assert sorted((r.leaf, r.subroot, r.root, tuple(map(tuple, r.proof))) for r in found) == sorted(wanted)
    assert all(r.folded == root for r in found)
    assert {r.digest for r in found} == {_hash(*(before + after for before, after in proof)) for *_, proof in wanted}


def test_a_changed_record_does_not_lead_to_the_root(spark):
    frame = spark.range(50).select("id", F.lit("a").alias("tree"), record_digest(F.col("id")).alias("leaf"))
    changed = F.when(F.col("id") == 7, record_digest(F.lit(None))).otherwise(F.col("leaf"))
    proven = prove_records(frame, "tree", "id", "leaf").withColumn("folded", fold_proof(changed, F.col("proof")))
    assert [r.id for r in proven.where("folded <> root").collect()] == [7]


def test_no_and_single_records(spark):
    frame = spark.range(1).select("id", F.lit(None).cast("string").alias("tree"), record_digest(F.lit(None)).alias("leaf"))
    assert prove_records(frame.limit(0), "tree", "id", "leaf").collect() == []
    row = prove_records(frame, "tree", "id", "leaf").first()
    assert row.leaf == row.subroot == row.root == sha256(b"-").hexdigest() and row.proof == []
