"""Statistical randomness tests for tokens, with false discovery rate control.

Generated keys are uniform and memoryless over their encoding's alphabet; identifiers, paths and
prose are not. However, short tokens pass any randomness test, so passing alone is not evidence.
The null hypothesis is therefore that a token is ordinary text, whose deviation from randomness
grows with the square root of its length. It is rejected when a token is long enough for that
deviation to be detectable and the tests find none.
"""

import operator
import string

from pyspark.sql import Column
from pyspark.sql import functions as F

from darkhours.llm.support.expressions import array_sum, characters, let, record

# Alphabets of common encodings, smallest first, each split into character classes.
ENCODINGS = {
    "hex": (string.digits, "abcdef"),
    "upper_hex": (string.digits, "ABCDEF"),
    "base32": (string.ascii_uppercase, "234567"),
    "base36": (string.digits, string.ascii_lowercase),
    "upper_base36": (string.digits, string.ascii_uppercase),
    "base62": (string.digits, string.ascii_uppercase, string.ascii_lowercase),
    "base64": (string.ascii_uppercase, string.ascii_lowercase, string.digits + "+/"),
    "base64url": (string.ascii_uppercase, string.ascii_lowercase, string.digits + "_-"),
}

# Assumed squared deviation per symbol of ordinary text. Camel-case identifiers, which most closely
# resemble base62, reach this value through their proportions of digits and capitals alone.
TEXT_BIAS_PER_SYMBOL = 0.75


def infer_encoding(token: Column) -> Column:
    """Return ``name`` and ``classes`` of the smallest encoding that matches the token, or null."""
    return F.coalesce(
        *(
            F.when(
                token.rlike(f"^[{''.join(classes)}]++$"),
                record(name=F.lit(name), classes=F.array(*map(F.lit, classes))),
            )
            for name, classes in ENCODINGS.items()
        )
    )


def randomness_statistics(token: Column, classes: Column) -> Column:
    """Compute four test statistics, each approximately standard normal for a random token.

    ``symbols`` and ``classes`` are chi-squared uniformity tests; the latter groups symbols by class
    to retain power when the token is shorter than the alphabet. ``runs`` counts transitions between
    the two halves of the alphabet, and ``serial`` measures the correlation of adjacent symbols.
    """
    alphabet = F.array_join(classes, "")
    alphabet_size = F.length(alphabet)
    length = F.length(token)

    def uniformity_z_score(bins: Column) -> Column:
        def chi_squared_term(bin_chars: Column) -> Column:
            observed = length - F.length(
                F.call_function("translate", token, bin_chars, F.lit(""))
            )
            return F.pow(observed, 2) / F.length(bin_chars)

        statistic = (
            array_sum(F.transform(bins, chi_squared_term)) * alphabet_size / length
            - length
        )
        return _chi_squared_as_normal(statistic, F.size(bins) - 1)

    def compute_statistics(centred: Column) -> Column:
        n_pairs = F.size(centred) - 1
        products = F.zip_with(
            F.slice(centred, 1, n_pairs), F.slice(centred, 2, n_pairs), operator.mul
        )
        sign_changes = F.size(F.filter(products, lambda product: product < 0))
        variance = (alphabet_size * alphabet_size - 1) / 12
        return record(
            symbols=uniformity_z_score(characters(alphabet)),
            classes=uniformity_z_score(classes),
            runs=(2.0 * sign_changes - n_pairs) / F.sqrt(n_pairs),
            serial=array_sum(products) / variance / F.sqrt(n_pairs),
        )

    def to_centred_indices(symbols: Column) -> Column:
        midpoint = (F.length(symbols) + 1) / 2
        return F.transform(
            characters(token), lambda symbol: F.instr(symbols, symbol) - midpoint
        )

    return let(let(alphabet, to_centred_indices), compute_statistics)


def ordinary_text_p_value(stats: Column, length: Column) -> Column:
    """Return the probability that ordinary text of this length looks at least this random.

    ``stats`` is the output of :func:`randomness_statistics`.
    """
    uniformity_scores = [
        F.greatest(stats[name], F.lit(0.0)) for name in ("symbols", "classes")
    ]
    distance = F.sqrt(
        sum(z * z for z in (*uniformity_scores, stats["runs"], stats["serial"]))
    )
    # The square root of a noncentral chi-squared variable is roughly normal with unit variance.
    return let(distance - F.sqrt(TEXT_BIAS_PER_SYMBOL * length + 2), _normal_cdf)


def benjamini_hochberg_filter(candidates: Column, fdr: float) -> Column:
    """Filter an array by ``p_value`` using Benjamini-Hochberg at false discovery rate ``fdr``."""

    def filter_significant(entries: Column) -> Column:
        p_values = F.sort_array(entries["p_value"])
        cutoff = F.array_max(
            F.filter(p_values, lambda p, i: p <= fdr * (i + 1) / F.size(entries))
        )
        return let(
            cutoff, lambda p: F.filter(entries, lambda entry: entry["p_value"] <= p)
        )

    return let(candidates, filter_significant)


def _chi_squared_as_normal(statistic: Column, degrees_of_freedom: Column) -> Column:
    """Convert a chi-squared statistic to a z-score with the Wilson-Hilferty transformation."""
    variance = 2 / (9 * degrees_of_freedom)
    return (F.cbrt(statistic / degrees_of_freedom) - 1 + variance) / F.sqrt(variance)


def _normal_cdf(z: Column) -> Column:
    """Compute the standard normal CDF with Page's approximation, accurate to about 0.0002."""
    return (1 + F.tanh(0.7978846 * (z + 0.044715 * z * z * z))) / 2
