"""Binning of numeric values into ordered, labelled bands."""

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyframe.functions.values import ColumnOrName, as_column


@dataclass(frozen=True)
class Bands:
    """Contiguous bins between strictly increasing `edges`; an infinite edge is unbounded.

    A band includes its upper edge, or its lower edge if `upper_included` is false. Out-of-range
    and null values map to null.
    """

    edges: tuple[float, ...]
    labels: tuple[str, ...]
    upper_included: bool = True

    def __post_init__(self) -> None:
        if not self.labels or len(self.edges) != len(self.labels) + 1:
            raise ValueError(
                "bands need at least one label, and one edge more than labels"
            )
        if list(self.edges) != sorted(set(self.edges)):
            raise ValueError(f"band edges must rise strictly, got {self.edges}")

    def number(self, value: ColumnOrName) -> Column:
        """Return the 1-based index of the value's band. Sort by this rather than by the label."""
        value = as_column(value)
        band_index = F.when(self._before(value, self.edges[0]), None)
        for index, edge in enumerate(self.edges[1:], start=1):
            band_index = band_index.when(self._before(value, edge), index)
        return band_index

    def label(self, value: ColumnOrName) -> Column:
        """Return the label of the value's band."""
        return self.label_of(self.number(value))

    def label_of(self, band_index: ColumnOrName) -> Column:
        """Return the label for a 1-based band index."""
        return F.try_element_at(F.lit(list(self.labels)), as_column(band_index))

    def _before(self, value: Column, edge: float) -> Column:
        return value <= edge if self.upper_included else value < edge
