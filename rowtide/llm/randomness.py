"""Statistical randomness tests for encoded strings, implemented as column expressions.

The frequency, runs and serial-correlation tests follow Knuth, "The Art of Computer Programming",
volume 2, section 3.3.2.
"""

import math
from string import ascii_lowercase, ascii_uppercase, digits

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_remove,
    btrim,
    cbrt,
    coalesce,
    exp,
    instr,
    least,
    length,
    lit,
    regexp_count,
    size,
    split,
    sqrt,
    struct,
    transform,
    try_divide,
    when,
)

from rowtide.llm.expressions import let, total

# Each alphabet is ordered by digit value. Encodings are listed from smallest alphabet to largest.
ENCODINGS = {
    "hex": digits + "abcdef",
    "upper_hex": digits + "ABCDEF",
    "base32": ascii_uppercase + "234567",
    "base36": digits + ascii_lowercase,
    "upper_base36": digits + ascii_uppercase,
    "base62": digits + ascii_uppercase + ascii_lowercase,
    "base64": ascii_uppercase + ascii_lowercase + digits + "+/",
    "base64url": ascii_uppercase + ascii_lowercase + digits + "-_",
}
_CHARACTER_CLASSES = ["[0-9]", "[A-Z]", "[a-z]", "[^0-9A-Za-z]"]


def infer_encoding(token: Column) -> Column:
    """Return the `name` and `alphabet` of the smallest encoding that matches the token, or null."""
    return coalesce(
        *(
            when(
                btrim(token, lit(alphabet)) == "",
                struct(lit(name).alias("name"), lit(alphabet).alias("alphabet")),
            )
            for name, alphabet in ENCODINGS.items()
        )
    )


def run_randomness_tests(token: Column, alphabet: Column) -> Column:
    """Return four p-values for the hypothesis that characters are i.i.d. uniform on the alphabet.

    The tests cover character frequency, character class frequency (digits, uppercase, lowercase
    and symbols), runs in the lower and upper halves of the alphabet, and serial correlation.
    """
    alphabet_size = length(alphabet)
    centred_values = transform(
        split(token, ""), lambda c: instr(alphabet, c) - (alphabet_size + 1) / 2
    )

    def compute_p_values(values: Column) -> Column:
        frequency_p_values = [
            _uniformity_p_value(values, alphabet_size),
            _class_balance_p_value(token, alphabet),
        ]
        return array(
            *frequency_p_values,
            _runs(values),
            _serial_correlation_p_value(values, alphabet_size)
        )

    return let(centred_values, compute_p_values)


def normal_tail(z: Column) -> Column:
    """Approximate P(Z > z) to within 0.3% relative error (Börjesson and Sundberg, 1979)."""

    def approximate_tail(z: Column) -> Column:
        density = exp(-z * z / 2) / math.sqrt(2 * math.pi)
        upper_tail = density / (0.661 * F.abs(z) + 0.339 * sqrt(z * z + 5.51))
        return when(z >= 0, upper_tail).otherwise(1 - upper_tail)

    return let(z, approximate_tail)


def chi_squared_tail(statistic: Column, dof: Column) -> Column:
    """Approximate P(X > statistic) using the Wilson-Hilferty cube-root transformation."""
    variance = 2 / (9 * dof)
    return normal_tail((cbrt(statistic / dof) - 1 + variance) / sqrt(variance))


def _uniformity_p_value(values: Column, alphabet_size: Column) -> Column:
    def squared_count(value: Column) -> Column:
        return F.pow(size(values) - size(array_remove(values, value)), 2)

    sum_of_squares = total(transform(array_distinct(values), squared_count))
    return chi_squared_tail(
        sum_of_squares * alphabet_size / size(values) - size(values), alphabet_size - 1
    )


def _class_balance_p_value(token: Column, alphabet: Column) -> Column:
    """Run the frequency test on character classes, which has power even on short tokens."""

    def chi_squared_term(pattern: Column) -> Column:
        expected = regexp_count(alphabet, pattern) / length(alphabet) * length(token)
        observed = regexp_count(token, pattern)
        return let(expected, lambda mean: try_divide(F.pow(observed - mean, 2), mean))

    class_terms = array_compact(
        array(*(chi_squared_term(lit(pattern)) for pattern in _CHARACTER_CLASSES))
    )
    return let(
        class_terms, lambda terms: chi_squared_tail(total(terms), size(terms) - 1)
    )


def _runs(values: Column) -> Column:
    """Return the p-value of the runs test.

    Every alphabet has an even size, so each transition switches halves with probability 1/2.
    """
    n_transitions = size(values) - 1
    n_sign_changes = size(
        F.filter(_adjacent_products(values), lambda product: product < 0)
    )
    return _two_sided_p_value(
        (F.abs(n_sign_changes - n_transitions / 2) - 0.5) / sqrt(n_transitions / 4)
    )


def _serial_correlation_p_value(values: Column, alphabet_size: Column) -> Column:
    variance = (alphabet_size * alphabet_size - 1) / 12
    abs_product_sum = F.abs(total(_adjacent_products(values)))
    return _two_sided_p_value(abs_product_sum / variance / sqrt(size(values) - 1))


def _adjacent_products(values: Column) -> Column:
    return transform(
        F.slice(values, 2, size(values)), lambda value, i: value * values[i]
    )


def _two_sided_p_value(z: Column) -> Column:
    return least(2 * normal_tail(z), lit(1.0))
