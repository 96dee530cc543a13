"""A manifest that proves what a set of records holds: one digest for all, and a short proof for each record.

Records of a group are the leaves of a tree, in the order of their keys. Eight
neighbours at a time become one digest until one is left, and the groups'
digests are joined in the same way. A record with its proof gives the digest of
the whole again; a changed record does not.

Leaves are never sorted. Every 64 possible keys have a bitmap of those that
occur, and a directory holds how many records come before each bitmap. The
place of a leaf is that number and the bits below its own.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wattline.operators.keys import number_rows
from wattline.session import stage, with_size_check

FAN_OUT_BITS = 3
FAN_OUT = 1 << FAN_OUT_BITS
# A page of the directory has this many bitmaps at most, and a book as many pages.
PAGE_BITS = 20
# The bitmap of records without a key, before all others.
NO_KEY = -(1 << 57) - 1


def record_digest(*fields: str | Column) -> Column:
    """SHA-256 of a record in hexadecimal: each field as its length in bytes, a colon and its text, or ``-`` if NULL."""
    texts = [(F.col(f) if isinstance(f, str) else f).cast("string") for f in fields]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


def _with_places(leaves: DataFrame) -> DataFrame:
    """``tree``, ``place``, ``total`` (leaves of the tree), ``leaf`` and ``kept`` from ``tree``, ``id``, ``leaf`` and ``kept``.

    Places count from 0. Records without an id come first; those with the same
    id are ordered by their digest, so only they are sorted.
    """
    leaves = leaves.withColumns({"word": F.coalesce(F.shiftright("id", 6), F.lit(NO_KEY)),
                                 "bit": F.coalesce(F.col("id").bitwiseAND(63), F.lit(0)).cast("int")}).drop("id")
    words = stage(leaves.groupBy("tree", "word").agg(F.count("*").alias("n"), F.expr("bit_or(shiftleft(1L, bit))").alias("bits")), "bitmaps")

    def before(rows: DataFrame, within: list[str], order: str, name: str) -> DataFrame:
        earlier = Window.partitionBy("tree", *within).orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
        return rows.withColumn(name, F.coalesce(F.sum("n").over(earlier), F.lit(0))).drop("n")

    paged = words.withColumns({"page": F.shiftright("word", PAGE_BITS), "book": F.shiftright("word", 2 * PAGE_BITS)})
    pages = paged.groupBy("tree", "book", "page").agg(F.sum("n").alias("n"))
    books = pages.groupBy("tree", "book").agg(F.sum("n").alias("n"))
    totals = books.groupBy("tree").agg(F.sum("n").alias("total"))
    directory = (before(paged, ["page"], "word", "in_page").join(before(pages, ["book"], "page", "in_book"), ["tree", "book", "page"])
                 .join(before(books, [], "book", "in_tree"), ["tree", "book"]).join(totals, "tree")
                 .select("tree", "word", "bits", "total", (F.col("in_page") + F.col("in_book") + F.col("in_tree")).alias("before")))
    shared = words.where("n > bit_count(bits)").select("tree", "word")
    below = F.expr("bit_count(shiftleft(bits, 63 - bit)) - 1")
    if not shared.isEmpty():
        # Some records have the same key: number those, and count from the first of their bitmap.
        shared = with_size_check(shared)
        numbered = number_rows(leaves.join(shared, ["tree", "word"], "left_semi"), [F.col(c) for c in ("tree", "word", "bit", "leaf")], "number")
        firsts = numbered.groupBy("tree", "word").agg(F.min("number").alias("first"))
        leaves = leaves.join(shared, ["tree", "word"], "left_anti").withColumn("number", F.lit(None).cast("long")).unionByName(numbered)
        directory = directory.join(firsts, ["tree", "word"], "left")
        below = F.coalesce(F.col("number") - F.col("first"), below)
    directory = with_size_check(stage(directory, "directory"))
    return leaves.join(directory, ["tree", "word"]).select("tree", (F.col("before") + below).alias("place"), "total", "leaf", "kept")


def _climb(nodes: DataFrame, largest: int) -> tuple[list[DataFrame], DataFrame]:
    """Join neighbours level by level until every tree has one node: the runs of each level, lowest first, and the last nodes.

    ``nodes`` have the columns of ``_with_places``; ``largest`` is the greatest ``total``.
    """
    slot = F.col("place").bitwiseAND(FAN_OUT - 1).cast("int").alias("slot")
    members = [F.collect_list(F.struct(slot, "kept")).alias("members")]
    levels = []
    while not levels or largest > 1:
        in_order = F.array_sort(F.collect_list(F.struct(slot, "leaf")))
        runs = nodes.groupBy("tree", F.shiftright("place", FAN_OUT_BITS).alias("place"), "total").agg(
            F.transform(in_order, lambda node: node["leaf"]).alias("digests"), *members)
        levels.append(stage(runs, "runs"))
        # A tree with one node left waits for the others.
        joined = F.when(F.col("total") > 1, F.sha2(F.array_join("digests", ""), 256)).otherwise(F.col("digests")[0])
        nodes = levels[-1].select("tree", "place", F.ceil(F.col("total") / FAN_OUT).alias("total"), joined.alias("leaf"))
        largest, members = -(-largest // FAN_OUT), []
    return levels, nodes


def _descend(levels: list[DataFrame], proofs: DataFrame) -> DataFrame:
    """Carry the ``proof`` of every tree's last node (and further columns) down to the leaves; gives those and ``kept``."""
    more = [c for c in proofs.columns if c not in ("tree", "place", "proof")]
    for level in range(len(levels) - 1, -1, -1):
        slot = F.posexplode("digests").alias("slot", "own") if level else F.explode("members").alias("member")
        rows = levels[level].join(proofs, ["tree", "place"]).select("tree", "place", "total", "digests", "proof", *more, slot)
        if not level:
            rows = rows.select("*", "member.*")
        step = F.struct(F.array_join(F.slice("digests", F.lit(1), F.col("slot")), "").alias("left"),
                        F.array_join(F.slice("digests", F.col("slot") + 2, F.lit(FAN_OUT)), "").alias("right"))
        proof = F.when(F.col("total") > 1, F.concat(F.array(step), "proof")).otherwise(F.col("proof"))
        own = [F.col("digests")[F.col("slot")].alias("leaf"), "kept"] if not level else []
        proofs = rows.select("tree", (F.col("place") * FAN_OUT + F.col("slot")).alias("place"), proof.alias("proof"), *more, *own)
    return proofs


def build_manifest(records: DataFrame, key: str, group: str, fields: list[str], keep: list[str] | None = None) -> DataFrame:
    """Columns ``keep`` of every record (all by default) with its ``leaf``, ``subroot``, ``root`` and ``proof``.

    ``leaf`` is the ``record_digest`` of ``fields``. ``subroot`` joins all leaves
    of the same ``group`` in ascending order of the whole-number ``key``, and
    ``root`` all subroots in the order of their group as UTF-8 bytes, a NULL
    group first. Of several records with one key the smaller digest comes first,
    and a NULL key before all others. ``proof`` holds, level by level up to the
    root, the digests of the neighbours to the ``left`` and ``right``.

    An empty table gives no rows. Kept columns named like a new one give way to it.
    """
    new = ("leaf", "subroot", "root", "proof")
    kept = F.struct(F.lit(0).alias("_"), *[F.col(f"`{c}`") for c in (records.columns if keep is None else keep) if c not in new])
    group_name = F.coalesce(F.concat(F.lit("="), F.col(group).cast("string")), F.lit(""))
    leaves = stage(records.select(group_name.alias("tree"), F.col(key).cast("long").alias("id"), record_digest(*fields).alias("leaf"),
                                  kept.alias("kept")), "leaves")
    placed = stage(_with_places(leaves), "placed")
    levels, subroots = _climb(placed, placed.agg(F.max("total")).first()[0] or 0)
    trees = number_rows(subroots.select("tree", "leaf"), [F.col("tree")], "number")
    count = trees.count()
    roots, top = _climb(trees.select(F.lit("").alias("tree"), (F.col("number") - 1).alias("place"), F.lit(count).cast("long").alias("total"), "leaf",
                                     F.struct(F.col("tree").alias("name")).alias("kept")), count)
    no_steps = F.array().cast("array<struct<left:string,right:string>>")
    of_trees = _descend(roots, top.select("tree", "place", no_steps.alias("proof"), F.col("leaf").alias("root")))
    proofs = of_trees.select(F.col("kept.name").alias("tree"), F.lit(0).cast("long").alias("place"), "proof", "root", F.col("leaf").alias("subroot"))
    return _descend(levels, proofs).select("kept.*", *new).drop("_")


def fold_proof(leaf: str | Column, proof: str | Column = "proof") -> Column:
    """The digest of the whole that a record's digest and its proof lead to."""
    return F.aggregate(proof, F.col(leaf) if isinstance(leaf, str) else leaf,
                       lambda own, step: F.sha2(F.concat(step["left"], own, step["right"]), 256))
