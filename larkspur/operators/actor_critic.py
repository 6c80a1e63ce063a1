"""Evaluates an actor and a critic network on logged transitions.

Both are dense networks without biases. A table row needs thousands of
multiplications, so whole batches are multiplied as matrices inside the tasks.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

Layers = Sequence[np.ndarray]

TARGETS = "run_id long, episode int, step int, value double, next_action array<double>, next_value double, target double"


def dense(x: np.ndarray, layers: Layers) -> np.ndarray:
    """Rows after ``layers``, each followed by a cut of negative values to 0."""
    for weights in layers:
        x = np.maximum(x @ weights, 0.0)
    return x


@dataclass
class ActorCritic:
    """``actor`` ends in its output layer; the critic adds its state and action branches before its ``output`` layer."""

    actor: Layers
    state_branch: Layers
    action_branch: Layers
    output: np.ndarray
    high: float = 900.0

    def act(self, states: np.ndarray) -> np.ndarray:
        """Actions between 0 and ``high``."""
        return self.high / (1.0 + np.exp(-(dense(states, self.actor[:-1]) @ self.actor[-1])))

    def value(self, states: np.ndarray, actions: np.ndarray) -> np.ndarray:
        return ((dense(states, self.state_branch) + dense(actions, self.action_branch)) @ self.output)[:, 0]


def critic_targets(transitions: DataFrame, networks: ActorCritic, gamma: float) -> DataFrame:
    """Each transition's value beside its target: the reward, plus the discounted value of the next state unless done.

    A ``next_state`` cut short by the end of the log has no next action or
    value, and no target unless the transition is done.
    """
    full = len(networks.actor[0])

    def run(batches):
        for rows in filter(len, batches):
            states, actions = (np.array(rows[c].tolist(), dtype=float) for c in ("state", "action"))
            whole = (rows["next_state"].map(len) == full).to_numpy()
            next_actions, next_values = np.full(len(rows), None, dtype=object), np.full(len(rows), np.nan)
            if whole.any():
                following = np.array(rows["next_state"][whole].tolist(), dtype=float)
                chosen = networks.act(following)
                for place, action in zip(np.flatnonzero(whole), chosen):
                    next_actions[place] = action
                next_values[whole] = networks.value(following, chosen)
            values = networks.value(states, actions)
            yield pd.DataFrame({
                "run_id": rows["run_id"], "episode": rows["episode"], "step": rows["step"], "value": values,
                "next_action": next_actions, "next_value": next_values,
                "target": np.where(rows["done"], rows["reward"], rows["reward"] + gamma * next_values),
            })

    return transitions.mapInPandas(run, TARGETS)
