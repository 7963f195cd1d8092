"""DataFrame operators: products, label propagation, components, distances, joins, sketches.

Each function takes and returns DataFrames; iterative ones take a
``tessera.plans.rounds.RoundStore`` for their per-round state.
"""
