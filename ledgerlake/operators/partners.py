"""Partner hierarchies: expand top partners to all their descendants and
report receivable and payable balances per group.

The expansion walks parent links one level per step as a join between the
current frontier and the partner table; it stops when a step adds nothing.
Visited (root, partner) pairs are removed from each new frontier, so a cycle
cannot repeat rows or loop forever. Every few steps the result is
written once under the shared checkpoint folder to keep the plan short.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlake.functions.money import total
from ledgerlake.sources.io import Scratch, materialize
from ledgerlake.sources.ledger import Ledger

CHECKPOINT_EVERY = 4


def expand_descendants(partners: DataFrame, roots: DataFrame, max_depth: int | None = None) -> DataFrame:
    """(root_id, partner_id, depth) for every root (a DataFrame of partner_id)
    and every partner reached from it downward through parent_id."""
    links = partners.filter(F.col("parent_id").isNotNull()).select(
        F.col("parent_id").alias("_parent"), F.col("partner_id").alias("_child")
    )
    members = roots.select(F.col("partner_id").alias("root_id"), "partner_id", F.lit(0).alias("depth")).distinct()
    frontier = members
    depth = 0
    while max_depth is None or depth < max_depth:
        depth += 1
        step = (
            frontier.join(links, frontier.partner_id == links._parent)
            .select("root_id", F.col("_child").alias("partner_id"), F.lit(depth).alias("depth"))
            .join(members.select("root_id", "partner_id"), ["root_id", "partner_id"], "left_anti")
            .dropDuplicates(["root_id", "partner_id"])
        )
        if depth % CHECKPOINT_EVERY == 0:
            step = materialize(step, "partner_tree_step")
        if step.isEmpty():
            break
        members = members.unionByName(step)
        if depth % CHECKPOINT_EVERY == 0:
            members = materialize(members, "partner_tree_members")
        frontier = step
    return members


def partner_tree_members(partners: DataFrame) -> DataFrame:
    """Every top partner that has children, expanded to itself and all descendants."""
    has_children = partners.filter(F.col("parent_id").isNotNull()).select(F.col("parent_id").alias("partner_id")).distinct()
    roots = partners.filter(F.col("parent_id").isNull()).join(has_children, "partner_id", "left_semi").select("partner_id")
    return expand_descendants(partners, roots).select("root_id", "partner_id", F.col("depth").cast("int"))


def top_partners(partners: DataFrame) -> DataFrame:
    """(root_id, partner_id): the top partner above every partner, itself included, for
    top partners that have others below them.

    Each step doubles how far a partner's link reaches, so a tree takes as many steps as
    its depth has binary digits. Partners whose parents form a ring reach no top."""
    spark = partners.sparkSession
    links = partners.select("partner_id", F.coalesce("parent_id", "partner_id").alias("up"))
    tops = partners.filter(F.col("parent_id").isNull()).select(F.col("partner_id").alias("root_id"))
    scratch = Scratch(spark)
    links = scratch(links, "partner_links")
    for _ in range(links.count().bit_length()):
        higher = links.select(F.col("partner_id").alias("up"), F.col("up").alias("further"))
        with scratch:  # drops the links before once the next ones are stored
            longer = Scratch(spark)
            stepped = longer(links.join(higher, "up").select("partner_id", F.col("further").alias("up"), (F.col("further") != F.col("up")).alias("moved")), "partner_links")
            links = stepped.select("partner_id", "up")
        scratch = longer
        if stepped.filter("moved").isEmpty():
            break
    with scratch:
        found = links.join(tops, F.col("up") == F.col("root_id")).select("root_id", "partner_id")
        parents = found.filter("root_id <> partner_id").select("root_id").distinct()
        return materialize(found.join(parents, "root_id"), "top_partners")


def filter_partner_tree(report: DataFrame, partners: DataFrame) -> DataFrame:
    """Rows of a report with a partner_id, under the top partner of their group as root_id.
    Rows of no partner, or of one in no group, are left out."""
    return report.join(top_partners(partners), "partner_id").select("root_id", *report.columns)


def partner_tree_ledger(L: Ledger) -> DataFrame:
    """Posted receivable (debit - credit) and payable (credit - debit) balance of
    each group: a top partner with all its descendants."""
    roots = L.partners.filter(F.col("parent_id").isNull()).select("partner_id")
    members = expand_descendants(L.partners, roots)
    sizes = members.groupBy("root_id").agg(F.count(F.lit(1)).alias("member_count"))
    accounts = L.accounts.filter(F.col("account_type").isin("asset_receivable", "liability_payable")).select(
        "account_id", "account_type"
    )
    per_partner = (
        L.posted_lines()
        .select("partner_id", "account_id", "debit", "credit")
        .join(accounts, "account_id")
        .groupBy("partner_id")
        .agg(
            F.sum(F.when(F.col("account_type") == "asset_receivable", F.col("debit") - F.col("credit"))).alias("rec"),
            F.sum(F.when(F.col("account_type") == "liability_payable", F.col("credit") - F.col("debit"))).alias("pay"),
        )
    )
    return (
        members.join(per_partner, "partner_id")
        .groupBy("root_id")
        .agg(total("rec").alias("receivable"), total("pay").alias("payable"))
        .join(sizes, "root_id")
        .select("root_id", F.col("member_count").cast("bigint"), "receivable", "payable")
    )
