"""Jaccard similarity threshold checks in integer arithmetic, so that boundary cases are exact."""

from fractions import Fraction

from pyspark.sql import Column
from pyspark.sql.functions import call_function, lit


def meets_threshold(overlap, size_sum, threshold: Fraction):
    """Return whether two sets with this overlap and sum of sizes meet the threshold. Accepts columns or arrays."""
    return (
        overlap * (threshold.denominator + threshold.numerator)
        >= size_sum * threshold.numerator
    )


def max_partner_size(overlap: Column, size: Column, threshold: Fraction) -> Column:
    """Return the largest size another set can have and still meet the threshold, given this set's size and overlap."""
    scaled_overlap = overlap * (threshold.denominator + threshold.numerator)
    return call_function("div", scaled_overlap, lit(threshold.numerator)) - size
