"""Estimate each agent's effect on connect share, controlling for the customers they called.

Whether a call connects is modelled by ridge regression with one effect per agent and one per phone
number. Given the agent effects, each phone effect is a shrunken mean, so the phone effects can be
eliminated, leaving one equation per agent. This system is solved by preconditioned conjugate gradients,
with all vectors stored as columns of a per-agent DataFrame. It usually converges in a few iterations.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, lit

from ringledger.functions.measures import has_outcome, outcome_count, sums, total_calls
from ringledger.operators.skew import find_hot_keys, salted_join, with_key_aggregates
from ringledger.session import run_concurrently, materialize

_AGENT, _NUMBER = "agent_id", "customer_phone"
_MAX_ITERATIONS = 200
_NEGLIGIBLE_ERROR = 1e-12


class _LinearSystem:
    """The linear system for the agent effects, represented by call counts per (agent, phone number) pair."""

    def __init__(self, calls: DataFrame, penalty: float):
        self.penalty = penalty
        self.pairs = materialize(
            calls.groupBy(_AGENT, _NUMBER).agg(
                total_calls(), outcome_count("connected")
            )
        )
        self.hot_agents, self.hot_numbers, self.mean = run_concurrently(
            calls.sparkSession,
            lambda: find_hot_keys(self.pairs, [_AGENT]),
            lambda: find_hot_keys(self.pairs, [_NUMBER]),
            lambda: calls.agg(avg(has_outcome("connected").cast("int"))).collect()[0][0]
            or 0.0,
        )

    def _with_number_totals(self, pairs: DataFrame, value: Column) -> DataFrame:
        """Add the totals of calls and ``value`` per phone number, and the regularized ``share`` attributed to each pair."""
        totals = {"number_calls": F.sum("total_calls"), "number_value": F.sum(value)}
        with_totals = with_key_aggregates(
            pairs, [_NUMBER], totals, self.hot_numbers, spread_by=_AGENT
        )
        return with_totals.withColumn(
            "share", col("total_calls") / (col("number_calls") + self.penalty)
        )

    def at_zero(self) -> DataFrame:
        """Return each agent's initial ``residual`` (all effects 0), matrix ``diagonal`` entry and ``row_sum``."""
        call_count = col("total_calls")
        share = col("share")
        excess_connects = col("connected") - self.mean * call_count
        by_agent = self._with_number_totals(self.pairs, excess_connects).groupBy(_AGENT)
        return by_agent.agg(
            *sums("total_calls", "connected"),
            F.sum(excess_connects - share * col("number_value")).alias("residual"),
            (self.penalty + F.sum(call_count - share * call_count)).alias("diagonal"),
            (self.penalty + F.sum(call_count - share * col("number_calls"))).alias(
                "row_sum"
            ),
        )

    def with_product(self, agents: DataFrame) -> DataFrame:
        """Add ``product``: the system matrix multiplied by the ``direction`` column."""
        with_direction = salted_join(
            self.pairs,
            agents.select(_AGENT, "direction"),
            [_AGENT],
            self.hot_agents,
            _NUMBER,
        )
        with_totals = self._with_number_totals(
            with_direction, col("total_calls") * col("direction")
        )
        absorbed = with_totals.groupBy(_AGENT).agg(
            F.sum(col("share") * col("number_value")).alias("absorbed")
        )
        product = (col("total_calls") + self.penalty) * col("direction") - col(
            "absorbed"
        )
        return (
            agents.join(absorbed, _AGENT)
            .withColumn("product", product)
            .drop("absorbed")
        )


def adjusted_connect_share(
    calls: DataFrame, penalty: float = 10.0, tolerance: float = 5e-4
) -> DataFrame:
    """Estimate each agent's connect share for average customers, to within a relative ``tolerance``.

    The matrix is diagonally dominant with non-positive off-diagonal entries, so the largest ratio of
    residual to row sum bounds every agent's error. This guaranteed bound is the stopping criterion.
    """
    system = _LinearSystem(calls, penalty)
    residual = col("residual")
    direction = col("direction")
    preconditioned_residual = residual / col("diagonal")
    share = system.mean + col("effect")

    agents = materialize(system.at_zero()).withColumns(
        {"effect": lit(0.0), "direction": lit(0.0)}
    )
    previous_norm_sq = float("inf")
    for _ in range(_MAX_ITERATIONS):
        residual_norm_sq, error_bound, min_share = agents.agg(
            F.sum(residual * preconditioned_residual),
            F.max(F.abs(residual) / col("row_sum")),
            F.min(F.abs(share)),
        ).collect()[0]
        if error_bound is None or error_bound <= max(
            tolerance * min_share, _NEGLIGIBLE_ERROR
        ):
            return agents.select(
                _AGENT,
                "total_calls",
                "connected",
                share.alias("adjusted_connect_share"),
            )
        with_direction = agents.withColumn(
            "direction",
            preconditioned_residual + residual_norm_sq / previous_norm_sq * direction,
        )
        agents = materialize(system.with_product(with_direction))
        step_size = (
            residual_norm_sq
            / agents.agg(F.sum(direction * col("product"))).collect()[0][0]
        )
        agents = agents.withColumns(
            {
                "effect": col("effect") + step_size * direction,
                "residual": residual - step_size * col("product"),
            }
        )
        previous_norm_sq = residual_norm_sq
    raise RuntimeError(
        f"The agents' effects did not settle within {_MAX_ITERATIONS} steps"
    )
