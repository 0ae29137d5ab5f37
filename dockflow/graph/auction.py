"""Asynchronous auction solver for transportation problems (Bertsekas and Castañón, 1989, 1991).

The value of moving a bike (``worth``) is a large constant reward minus the route cost, so the
optimal plan maximizes the number of bikes moved, then minimizes cost. One side of an area bids for
the other side's units. A bidder requires the same ``profit`` on all its units, and lowers it
whenever it has to outbid another bidder.

Bidders are partitioned into districts of bounded size, and each iteration has three steps:

1. attach each seller's book of standing bids to its routes (window partitioned by seller);
2. within each district, bid against the books and other local bidders until every bidder is
   satisfied (one task per district);
3. accept each seller's highest bids across districts, up to its capacity (window partitioned by
   seller).

A district sees a stale snapshot of other districts' bids, which is safe because bids only increase.
District boundaries shift between iterations, so bidders competing across a boundary soon end up in
the same district.

Once all bidders in an area are satisfied, bidders and sellers swap roles, so that lenders with
unsold bikes can lower their price. The plan is then within one bid increment (``step``) per bike of
the optimum, and the increment is reduced until the tolerance is met (epsilon scaling). Areas
progress independently and are excluded from later iterations once they converge. A district that
covers its entire area needs no synchronization, so it swaps roles locally within the iteration.
"""

import logging
from collections import Counter, defaultdict
from functools import reduce
from itertools import count
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Observation, Window, WindowSpec
from pyspark.sql import functions as F

from dockflow.parallelism import join_on_skewed_key, shuffle_by
from dockflow.storage.scratch import materialize

log = logging.getLogger(__name__)

TOLERANCE = 0.01

_STEP_DIVISOR = 16
_UNSOLD = None

_Number = Column | float


def cheapest_transport(routes: DataFrame, tolerance: float = TOLERANCE) -> DataFrame:
    """Solve the transportation problem and return the routes used, with a ``bikes`` count.

    Each area moves as many bikes as possible, at a cost within ``tolerance`` of the minimum.

    Args:
        routes: Integer ``area`` and ``cost`` columns, ``taker`` and ``lender`` structs, and any
            pass-through columns. Each struct has a ``uid``, a ``capacity`` and an array of the
            ``districts`` that the station cycles through across iterations.
    """
    bids, plans = _init_auction_state(routes), []
    for iteration in count():
        state = materialize(_accept_bids(bids))
        observation = Observation()
        metrics = F.count_if("done").alias("done"), F.count("*").alias("all")
        progress = materialize(
            _compute_progress(state, tolerance).observe(observation, *metrics)
        )
        log.info(
            "after pass %d, %d areas go on",
            iteration,
            observation.get["all"] - observation.get["done"],
        )
        state = state.join(progress, "area")
        if observation.get["done"] or not plans:
            plans.append(state.where("done AND bikes > 0"))
        if observation.get["done"] == observation.get["all"]:
            break
        active_state = _swap_roles(state.where("NOT done")).select(bids.columns)
        bids = _bids(active_state, iteration, tolerance)
    role_renames = {"seller": "taker", "bidder": "lender"}
    return (
        reduce(DataFrame.union, plans)
        .withColumnsRenamed(role_renames)
        .select(*routes.columns, "bikes")
    )


def _init_auction_state(routes: DataFrame) -> DataFrame:
    """Build the initial state, as if the lenders had just finished bidding.

    The reward per bike exceeds the cost of any chain of reassignments.
    """
    max_cost = F.max("cost") + 1
    reward = 2 * max_cost * F.count_distinct("taker.uid") + 1
    route_count = F.count("*").alias("area_routes")
    area_stats = routes.groupBy("area").agg(
        max_cost.alias("dearest"), reward.alias("step"), route_count
    )
    zero_columns = dict.fromkeys(["bikes", "profit", "reserve"], F.lit(0).cast("long"))
    initial_columns = zero_columns | {
        "worth": F.col("step") - F.col("cost"),
        "takers_bid": F.lit(False),
    }
    initial_state = join_on_skewed_key(routes, area_stats, "area").withColumns(
        initial_columns
    )
    return initial_state.withColumnsRenamed({"taker": "seller", "lender": "bidder"})


def _bids(state: DataFrame, number: int, tolerance: float) -> DataFrame:
    bid = F.struct("bidder.uid", F.expr("worth - profit AS price"), "bikes")
    book = F.sort_array(
        F.collect_list(F.when(F.col("bikes") > 0, bid)).over(_seller_window())
    )
    district = F.col("bidder.districts")[number % F.size("bidder.districts")]
    routes = shuffle_by(
        state.withColumns({"book": book, "district": district}), "area", "district"
    )
    return routes.groupBy("area", "district").applyInArrow(
        lambda district_routes: _run_auction_rounds(district_routes, tolerance),
        state.schema.toNullable(),
    )


def _accept_bids(bids: DataFrame) -> DataFrame:
    """Cap each bid at the seller's remaining capacity and record the ``highest`` price offered."""
    price = F.expr("worth - profit")
    price_window = _seller_window().orderBy(price.desc(), "bidder.uid")
    sold = F.sum("bikes").over(price_window.rowsBetween(Window.unboundedPreceding, -1))
    remaining = F.greatest(F.col("seller.capacity") - F.zeroifnull(sold), F.lit(0))
    highest_price = F.max(price).over(price_window)
    return bids.withColumns(
        {"bikes": F.least("bikes", remaining), "highest": highest_price}
    )


def _compute_progress(state: DataFrame, tolerance: float) -> DataFrame:
    """Flag each area as ``content`` (all bidders satisfied) and ``done`` (plan converged)."""
    bidders = state.groupBy("area", "dearest", "step", "takers_bid", "bidder.uid").agg(
        ((F.sum("bikes") == F.max("bidder.capacity")) | (F.max("profit") == 0)).alias(
            "content"
        ),
        F.sum("bikes").alias("bikes"),
        F.sum(F.col("bikes") * F.col("cost").cast("double")).alias("cost"),
    )
    all_satisfied = F.every("content")
    within_tolerance = _is_within_tolerance(
        F.col("step"), F.col("dearest"), F.sum("bikes"), F.sum("cost"), tolerance
    )
    converged = all_satisfied & ~F.col("takers_bid") & within_tolerance
    by_area = bidders.groupBy("area", "dearest", "step", "takers_bid")
    return by_area.agg(all_satisfied.alias("content"), converged.alias("done")).select(
        "area", "content", "done"
    )


def _is_within_tolerance(
    step: _Number, max_cost: _Number, bikes: _Number, cost: _Number, tolerance: float
) -> Column | bool:
    """Return whether an optimality gap of one ``step`` per bike is within the tolerance."""
    max_gap = 1.0 * step * bikes
    return (step <= max_cost) & (
        (max_gap <= tolerance * (cost - max_gap)) | (cost == 0) | (step == 1)
    )


def _swap_roles(state: DataFrame) -> DataFrame:
    """Swap bidders and sellers in areas where all bidders are satisfied.

    Each new bidder's profit is set from its highest offer. Units that no longer yield that profit
    under a smaller step are released.
    """
    reduced_step = F.greatest(F.expr(f"step DIV {_STEP_DIVISOR}"), F.lit(1))
    step = F.when(F.col("takers_bid"), F.col("step")).otherwise(reduced_step)
    profit = F.greatest(F.col("highest") - step, F.lit(0))
    swapped_columns = {
        "bidder": F.col("seller"),
        "seller": F.col("bidder"),
        "takers_bid": ~F.col("takers_bid"),
        "step": step,
        "profit": profit,
        "reserve": F.col("profit"),
        "bikes": F.when(
            F.col("worth") - profit >= F.col("profit"), F.col("bikes")
        ).otherwise(0),
    }
    return state.withColumns(
        {
            name: F.when(F.col("content"), expr).otherwise(F.col(name))
            for name, expr in swapped_columns.items()
        }
    )


def _seller_window() -> WindowSpec:
    return Window.partitionBy("area", "seller.uid")


def _run_auction_rounds(routes: pa.Table, tolerance: float) -> pa.Table:
    """Run one bidding round for a district, or run to convergence if it covers the entire area."""
    first_seller_indices = np.unique(
        routes.flatten()["seller.uid"].to_numpy(), return_index=True
    )[1]
    books = (
        routes.take(first_seller_indices)
        .flatten()
        .select(["seller.uid", "book"])
        .to_pylist()
    )
    routes = _run_bidding_round(
        routes.drop_columns(["book", "district"]), dict(map(dict.values, books))
    )
    while len(routes) == routes["area_routes"][0].as_py() and not _has_converged(
        routes, tolerance
    ):
        routes = _run_bidding_round(*_swap_roles_locally(routes))
    return routes


def _has_converged(routes: pa.Table, tolerance: float) -> bool:
    step, max_cost, takers_bid = (
        routes[key][0].as_py() for key in ("step", "dearest", "takers_bid")
    )
    bikes, costs = (routes[name].to_numpy().astype(float) for name in ("bikes", "cost"))
    return not takers_bid and _is_within_tolerance(
        step, max_cost, bikes.sum(), bikes @ costs, tolerance
    )


def _swap_roles_locally(routes: pa.Table) -> tuple[pa.Table, dict[int, list[dict]]]:
    """In-memory `_swap_roles` for a single-district area. Also returns the new sellers' books."""
    step = routes["step"][0].as_py()
    takers_bid = routes["takers_bid"][0].as_py()
    step = step if takers_bid else max(step // _STEP_DIVISOR, 1)
    column_names = "seller.uid", "bidder.uid", "worth", "profit", "bikes"
    bidders, sellers, worth, reserve, bikes = (
        routes.flatten()[name].to_numpy() for name in column_names
    )
    uids, bidder_indices = np.unique(bidders, return_inverse=True)
    profits = np.zeros(len(uids), np.int64)
    np.maximum.at(profits, bidder_indices, worth - reserve - step)
    prices = worth - profits[bidder_indices]
    bikes = np.where(prices >= reserve, bikes, 0)

    books = defaultdict(list)
    bids = np.column_stack([sellers, bidders, prices, bikes])[bikes > 0]
    for seller, *bid in sorted(bids.tolist()):
        books[seller].append(dict(zip(("uid", "price", "bikes"), bid)))
    swapped_routes = _with_columns(
        routes,
        bidder=routes["seller"],
        seller=routes["bidder"],
        takers_bid=np.full(len(routes), not takers_bid),
        step=np.full(len(routes), step),
        profit=profits[bidder_indices],
        reserve=reserve,
        bikes=bikes,
    )
    return swapped_routes, books


def _run_bidding_round(routes: pa.Table, books: dict[int, list[dict]]) -> pa.Table:
    """Assign the most profitable units to a district's bidders until all are satisfied.

    A bidder is satisfied when it has no unmet demand or its profit has dropped to zero.
    """
    flat_routes = routes.flatten()
    step = routes["step"][0].as_py()
    bidders = flat_routes["bidder.uid"].to_pylist()
    sellers = flat_routes["seller.uid"].to_pylist()
    profit = dict(zip(bidders, flat_routes["profit"].to_pylist()))
    unmet_demand = Counter(
        dict(zip(bidders, flat_routes["bidder.capacity"].to_pylist()))
    )
    worth = defaultdict(dict)
    allocations = {}
    standing_prices = {}
    for bidder, seller, value in zip(
        bidders, sellers, flat_routes["worth"].to_pylist()
    ):
        worth[bidder][seller] = value
    seller_supply = zip(
        flat_routes["seller.capacity"].to_pylist(), flat_routes["reserve"].to_pylist()
    )
    for seller, (capacity, reserve) in dict(zip(sellers, seller_supply)).items():
        book = books[seller]
        allocations[seller] = Counter({bid["uid"]: bid["bikes"] for bid in book})
        unmet_demand.subtract(allocations[seller])
        allocations[seller][_UNSOLD] = capacity - allocations[seller].total()
        standing_prices[seller] = {bid["uid"]: bid["price"] for bid in book} | {
            _UNSOLD: reserve
        }

    def get_price(seller: int, holder: int | None) -> int:
        if holder in profit:
            return worth[holder][seller] - profit[holder]
        return standing_prices[seller][holder]

    candidates = set(profit)
    while active_bidders := sorted(
        uid for uid in candidates if profit.get(uid) and unmet_demand[uid] > 0
    ):
        candidates = set(active_bidders)
        for bidder in active_bidders:
            lots = [
                (value - get_price(seller, holder), seller, holder)
                for seller, value in worth[bidder].items()
                for holder, bikes in allocations[seller].items()
                if bikes and holder != bidder
            ]
            next_best_gain = 0
            for gain, seller, holder in sorted(
                lots, key=itemgetter(0, 1), reverse=True
            ):
                quantity = (
                    min(unmet_demand[bidder], allocations[seller][holder])
                    if gain > 0
                    else 0
                )
                allocations[seller][bidder] += quantity
                allocations[seller][holder] -= quantity
                unmet_demand[bidder] -= quantity
                unmet_demand[holder] += quantity
                candidates.add(holder)
                if allocations[seller][holder]:
                    next_best_gain = gain
                    break
            profit[bidder] = max(min(profit[bidder], next_best_gain - step), 0)

    bikes = [allocations[seller][bidder] for bidder, seller in zip(bidders, sellers)]
    return _with_columns(
        routes, bikes=bikes, profit=[profit[bidder] for bidder in bidders]
    )


def _with_columns(table: pa.Table, **columns) -> pa.Table:
    return pa.table(dict(zip(table.column_names, table.columns)) | columns)
