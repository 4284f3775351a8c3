"""Who buys and who sells: profiles of suppliers and customers, and the ties between them."""

from datetime import datetime
from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    col,
    count,
    count_distinct,
    desc,
    explode,
    expr,
    isnotnull,
    lit,
    posexplode,
    size,
    sort_array,
    struct,
    to_date,
    unix_date,
    xxhash64,
)

from tenderloom.functions.lists import (
    distinct_non_null,
    explode_distinct,
    distinct_non_empty,
)
from tenderloom.functions.numbers import share_pct
from tenderloom.operators.contracts import eligible_contracts
from tenderloom.operators.graph import connected_components
from tenderloom.operators.joins import join_dimension
from tenderloom.operators.niches import is_toxic, count_niche_wins
from tenderloom.operators.ranking import first_per_group, argmax
from tenderloom.schemas import MARKET_KEY, MONEY, MONEY_TOTAL
from tenderloom.session import materialize
from tenderloom.settings import Rules

# A frequent-items sketch that tracks this many suppliers miscounts by under 0.2 percent of all
# wins, so cutting at 0.75 percent keeps everyone above 1 percent and nobody below 0.5.
_MAX_TRACKED_SUPPLIERS = 1_500
_MIN_LEADING_SHARE = 0.0075

# The most members of a team whose mates are listed one by one.
_SMALL_CONSORTIUM_SIZE = 16


def supplier_profiles(contracts: DataFrame) -> DataFrame:
    """Every supplier's size, reach, record of completion and main customer, over all its contracts."""
    won = explode_distinct(contracts, "suppliers", "inn")
    dealings = (
        won.groupBy("inn", "customer")
        .agg(
            expr("count(*) AS contracts"),
            expr("sum(price) AS volume"),
            expr("count_if(stage = 'EC') AS completed"),
            expr("count_if(stage = 'ET') AS terminated"),
            expr("min(published_at) AS earliest"),
            expr("max(published_at) AS latest"),
        )
        .groupBy("inn")
        .agg(
            F.sum("contracts").alias("contracts_count"),
            F.sum("volume").cast(MONEY_TOTAL).alias("total_volume"),
            count("customer").alias("customers_count"),
            F.sum("completed").alias("completed_count"),
            F.sum("terminated").alias("terminated_count"),
            F.min("earliest").alias("first_published"),
            F.max("latest").alias("last_published"),
            argmax("customer", "contracts").alias("main_customer"),
        )
    )
    reach = (
        won.selectExpr("inn", "region_code", "explode_outer(ktru) AS code")
        .groupBy("inn")
        .agg(
            count_distinct("region_code").alias("regions_count"),
            count_distinct("code").alias("codes_count"),
        )
    )
    return dealings.join(reach, "inn").selectExpr(
        "inn",
        "contracts_count",
        "total_volume",
        "regions_count",
        "customers_count",
        "codes_count",
        "completed_count",
        "terminated_count",
        "first_published",
        "last_published",
        "main_customer",
    )


def customer_profiles(
    contracts: DataFrame, as_of: datetime, rules: Rules = Rules()
) -> DataFrame:
    """Every customer's eligible contracts and favourite supplier; `captured` if that one dominates."""
    eligible = eligible_contracts(contracts, as_of, rules).filter(
        "customer IS NOT NULL"
    )
    profiles = (
        eligible.select(
            "customer",
            "price",
            posexplode(distinct_non_null("suppliers")).alias("position", "inn"),
        )
        .groupBy("customer", "inn")
        .agg(
            expr("count(*) AS named_in"),
            expr("count_if(position = 0) AS contracts_led"),
            expr("sum(price) FILTER (WHERE position = 0) AS price_led"),
        )
        .groupBy("customer")
        .agg(
            F.sum("contracts_led").alias("contracts_count"),
            F.sum("price_led").try_cast(MONEY).alias("total_price"),
            count("*").alias("unique_suppliers"),
            argmax("inn", "named_in").alias("top_supplier"),
            F.max("named_in").alias("top_contracts"),
        )
    )
    is_regular = col("contracts_count") >= rules.min_contracts
    verdict = {
        "top_share": share_pct(col("top_contracts"), col("contracts_count")),
        "captured": is_regular & is_toxic("top_contracts", "contracts_count", rules),
    }
    return profiles.withColumns(verdict).drop("top_contracts")


def split_purchase_suspects(
    contracts: DataFrame, limit: Decimal, days: int
) -> DataFrame:
    """Customer, supplier and code whose contracts, each within `limit`, together pass it within `days`.

    Each is shown with its costliest period. Contracts are summed per day first, so a window holds
    one row per day however busy the three are.
    """
    key = ["customer", "inn", "ktru_code"]
    small = contracts.filter(
        "customer IS NOT NULL AND published_at IS NOT NULL AND price > 0"
    ).filter(col("price") <= limit)
    daily = (
        explode_distinct(
            explode_distinct(small, "suppliers", "inn"), "ktru", "ktru_code"
        )
        .groupBy(*key, unix_date(to_date("published_at")).alias("day"))
        .agg(count("*").alias("contracts"), F.sum("price").alias("spent"))
    )
    period = Window.partitionBy(*key).orderBy("day").rangeBetween(0, days - 1)
    periods = daily.withColumns(
        {
            "contracts_count": F.sum("contracts").over(period),
            "total_price": F.sum("spent").over(period).cast(MONEY),
        }
    )
    costliest = first_per_group(
        periods.filter(col("total_price") > limit), key, [desc("total_price"), "day"]
    )
    return costliest.selectExpr(
        *key,
        "date_from_unix_date(day) AS period_start",
        "contracts_count",
        "total_price",
    )


def approx_leading_suppliers(contracts: DataFrame) -> DataFrame:
    """Suppliers with about 1 percent or more of a region's wins. Only bounded sketches are shuffled."""
    most_leaders = int(2 / _MIN_LEADING_SHARE)
    return (
        explode_distinct(
            contracts.filter("region_code IS NOT NULL"), "suppliers", "inn"
        )
        .groupBy("region_code")
        .agg(
            expr(
                f"approx_top_k(inn, {most_leaders}, {_MAX_TRACKED_SUPPLIERS}) AS leaders"
            ),
            count("*").alias("region_wins"),
        )
        .selectExpr(
            "region_code", "inline(leaders) AS (inn, wins_estimate)", "region_wins"
        )
        .filter(col("wins_estimate") >= col("region_wins") * _MIN_LEADING_SHARE)
    )


def find_consortia(contracts: DataFrame) -> DataFrame:
    """The distinct sets of two or more suppliers that have won together, each as a sorted `team`."""
    teams = contracts.filter("size(suppliers) > 1").select(
        sort_array(distinct_non_empty("suppliers")).alias("team")
    )
    return teams.filter("size(team) > 1").distinct()


def _with_supplier_group(rows: DataFrame, teams: DataFrame) -> DataFrame:
    """Add `group_inn`: the smallest supplier that `inn` is linked to through joint wins, or itself."""
    # Linking every member to the first connects a team without listing its pairs.
    roots = connected_components(
        teams.selectExpr("team[0] AS left", "explode(team) AS right")
    )
    joined = join_dimension(
        rows, roots.withColumnRenamed("node", "inn"), ["inn"], "left"
    )
    return joined.selectExpr("* EXCEPT (root)", "coalesce(root, inn) AS group_inn")


def _count_partners(teams: DataFrame) -> DataFrame:
    """Per supplier in a consortium, the number of distinct `partners` that it has won with.

    Suppliers who sit in the same large teams form a *circle*, and reach the same others through
    them. Those are counted once per circle, so large teams never turn into their pairs. Only small
    teams are listed, for the partners that the circle does not reach.
    """
    large = teams.filter(size("team") > _SMALL_CONSORTIUM_SIZE).selectExpr(
        "sha2(to_json(team), 256) AS team_id", "team"
    )
    seats = large.selectExpr("team_id", "explode(team) AS inn")
    halves = [
        bit_xor(xxhash64("team_id", lit(seed))).alias(f"half_{seed}")
        for seed in range(2)
    ]
    circles = materialize(seats.groupBy("inn").agg(struct(*halves).alias("circle")))
    delegates = circles.groupBy("circle").agg(
        F.min("inn").alias("inn"), count("*").alias("members")
    )
    seated = join_dimension(seats, delegates, ["inn"]).drop("inn")
    reached = seated.select("team_id", "circle").join(
        seated.withColumnRenamed("circle", "reached"), "team_id"
    )
    reached = reached.drop("team_id").distinct()
    reach = reached.groupBy("circle").agg(expr("sum(members) - 1 AS partners"))

    small = teams.filter(size("team") <= _SMALL_CONSORTIUM_SIZE).withColumn(
        "inn", explode("team")
    )
    mates = small.selectExpr(
        "inn", "explode(array_remove(team, inn)) AS partner"
    ).distinct()
    placed = join_dimension(
        join_dimension(mates, circles, ["inn"], "left"),
        circles.toDF("partner", "reached"),
        ["partner"],
        "left",
    )
    in_circles = isnotnull("circle") & isnotnull("reached")
    beyond = join_dimension(
        placed.filter(in_circles), reached, ["circle", "reached"], "left_anti"
    )
    further = placed.filter(~in_circles).unionByName(beyond).selectExpr("inn", "1")
    counts = (
        join_dimension(circles, reach, ["circle"])
        .select("inn", "partners")
        .union(further)
    )
    return counts.groupBy("inn").agg(F.sum("partners").alias("partners"))


def supplier_groups(contracts: DataFrame) -> DataFrame:
    """Every supplier with the group that chains of joint wins tie it to, and its direct partners."""
    teams = materialize(find_consortia(contracts))
    linked = materialize(_with_supplier_group(_count_partners(teams), teams))
    sizes = linked.groupBy("group_inn").agg(count("*").alias("group_size"))
    everyone = contracts.select(
        explode(distinct_non_empty("suppliers")).alias("inn")
    ).distinct()
    return everyone.join(
        join_dimension(linked, sizes, ["group_inn"]), "inn", "left"
    ).selectExpr(
        "inn",
        "coalesce(group_inn, inn) AS group_inn",
        "coalesce(group_size, 1) AS group_size",
        "coalesce(partners, 0) AS partners",
    )


def group_captured_niches(
    niches: DataFrame, contracts: DataFrame, as_of: datetime, rules: Rules = Rules()
) -> DataFrame:
    """Niches where no single supplier has a toxic share of the wins, but one linked group has."""
    wins = _with_supplier_group(
        count_niche_wins(niches, contracts, as_of, rules).filter("inn <> ''"),
        find_consortia(contracts),
    )
    per_niche = (
        wins.groupBy(*MARKET_KEY, "group_inn")
        .agg(
            F.sum("wins").alias("wins"),
            count("*").alias("members"),
            F.max("wins").alias("best_member"),
        )
        .groupBy(*MARKET_KEY)
        .agg(
            F.sum("wins").alias("total_wins"),
            F.max(struct("wins", "group_inn", "members")).alias("top_group"),
            F.max("best_member").alias("top_wins"),
        )
    )
    captured = per_niche.filter(
        is_toxic("top_group.wins", "total_wins", rules)
        & ~is_toxic("top_wins", "total_wins", rules)
    )
    return niches.join(captured, MARKET_KEY).select(
        *MARKET_KEY,
        "status",
        "top_group.group_inn",
        "top_group.members",
        share_pct(col("top_group.wins"), col("total_wins")).alias("group_pct"),
        share_pct(col("top_wins"), col("total_wins")).alias("top_supplier_pct"),
    )
