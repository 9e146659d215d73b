"""SQL expressions for repair decisions, confusion matrix counts and costs."""

from dataclasses import dataclass

from brakesight.functions.sql_text import literal

# Minimum score at which a truck is inspected; roughly the break-even point under the default costs.
REPAIR_THRESHOLD = 0.021

# Decision rule for models whose training weights already account for the costs.
DEFAULT_PREDICTION_EXPR = "(score > 0.5D)"


def meets_threshold(threshold: float, score: str = "score") -> str:
    """Return a predicate that is true when the score is at or above the inspection threshold."""
    return f"({score} >= {literal(float(threshold))})"


def confusion_count_exprs(prediction: str) -> dict[str, str]:
    """Return aggregate expressions for the confusion matrix of a boolean prediction against ``label``."""
    return {
        "tp": f"count_if({prediction} AND label = 1)",
        "fp": f"count_if({prediction} AND label = 0)",
        "fn": f"count_if(NOT {prediction} AND label = 1)",
        "tn": f"count_if(NOT {prediction} AND label = 0)",
    }


@dataclass(frozen=True)
class CostMatrix:
    """Dollar cost of each outcome, given as a number or a column name. True negatives cost nothing."""

    caught_fault: int | str = 25
    needless_inspection: int | str = 10
    missed_fault: int | str = 500

    @property
    def positive_weight(self) -> float:
        """Training weight of a positive (faulty) readout relative to a negative one."""
        return self.missed_fault / self.needless_inspection

    def total(self, tp: str = "tp", fp: str = "fp", fn: str = "fn") -> str:
        """Return an expression for the total cost of the given confusion matrix counts."""
        return f"({self.caught_fault} * ({tp}) + {self.needless_inspection} * ({fp}) + {self.missed_fault} * ({fn}))"

    def of_decision(self, prediction: str) -> str:
        """Return an expression for the per-row cost of a prediction, given the row's ``label``."""
        inspection_cost = (
            f"if(label = 1, {self.caught_fault}, {self.needless_inspection})"
        )
        return f"bigint(if({prediction}, {inspection_cost}, if(label = 1, {self.missed_fault}, 0)))"


DEFAULT_COST_MATRIX = CostMatrix()
