"""Eigenvalues and eigenvectors of an integer symmetric matrix without negative eigenvalues.

Nothing is rounded before the end, so close or repeated eigenvalues are told apart
by the matrix alone.

1. The characteristic polynomial is computed modulo many primes, each by reduction to
   Hessenberg form, and put together by Chinese remaindering.
2. All its roots are real.  For such a polynomial the number of roots above ``x`` is exactly the
   number of sign changes among its derivatives at ``x``, so halving an interval finds
   any one root by its rank to as many bits as asked for.
3. Inverse iteration in fixed-point integers turns a root into the null-space of the
   matrix less that root; a repeated root gives an orthonormal basis of it.
"""

from __future__ import annotations

from math import isqrt

import numpy as np

BITS = 64         # binary places of eigenvalues
WORK_BITS = 320   # binary places of the fixed-point numbers in inverse iteration


def primes_below(limit: int, count: int) -> list[int]:
    """The ``count`` largest primes below ``limit``, which is at most 2^31."""
    small = np.ones(1 << 16, dtype=bool)
    small[:2] = False
    for i in range(2, 256):
        if small[i]:
            small[i * i::i] = False
    small = np.flatnonzero(small)
    found: list[int] = []
    high = limit
    while len(found) < count:
        low = max(high - (1 << 18), 2)
        alive = np.ones(high - low, dtype=bool)
        for p in small[small.astype(np.int64) ** 2 < high].tolist():
            alive[max(p * p, -(-low // p) * p) - low::p] = False
        found += (np.flatnonzero(alive)[::-1] + low).tolist()
        high = low
    return found[:count]


def coefficient_bits(matrix: np.ndarray) -> int:
    """Bits that hold any coefficient of the characteristic polynomial, sign included."""
    # with roots r_i >= 0, no coefficient exceeds the product of (1 + r_i) <= (1 + trace / d) ** d
    d = len(matrix)
    return d * (1 + int(sum(matrix[i, i] for i in range(d))) // d + 1).bit_length() + 2


def polynomial_modulo(matrix: np.ndarray, p: int) -> list[int]:
    """Coefficients of ``det(x I - matrix)`` modulo the prime ``p``, highest power first."""
    H = np.array(matrix % p, dtype=np.int64)
    d = len(H)
    for k in range(1, d - 1):
        below = np.flatnonzero(H[k:, k - 1])
        if not len(below):
            continue
        pivot = k + int(below[0])
        H[[k, pivot]] = H[[pivot, k]]
        H[:, [k, pivot]] = H[:, [pivot, k]]
        factors = H[k + 1:, k - 1] * pow(int(H[k, k - 1]), -1, p) % p
        H[k + 1:] = (H[k + 1:] - factors[:, None] * H[k][None, :] % p) % p
        H[:, k] = (H[:, k] + (H[:, k + 1:] * factors % p).sum(axis=1)) % p
    # the polynomials of the leading blocks, lowest power first, each from those before it
    blocks = np.zeros((d + 1, d + 1), dtype=np.int64)
    blocks[0, 0] = 1
    for k in range(1, d + 1):
        blocks[k, 1:] = blocks[k - 1, :-1]
        blocks[k] = (blocks[k] - H[k - 1, k - 1] * blocks[k - 1]) % p
        products = [1]
        for i in range(k - 1, 0, -1):
            products.append(products[-1] * int(H[i, i - 1]) % p)
        weights = H[:k - 1, k - 1] * np.array(products[:0:-1], dtype=np.int64) % p
        blocks[k] = (blocks[k] - (weights[:, None] * blocks[:k - 1] % p).sum(axis=0)) % p
    return blocks[d, ::-1].tolist()


def combine_residues(residues: dict[int, list[int]]) -> list[int]:
    """The integers of least absolute value with the given remainders modulo each prime."""
    whole = 1
    for p in residues:
        whole *= p
    values = [0] * len(next(iter(residues.values())))
    for p, row in residues.items():
        rest = whole // p
        unit = rest * pow(rest, -1, p)
        values = [v + r * unit for v, r in zip(values, row, strict=True)]
    return [v - whole if v > whole // 2 else v for v in (v % whole for v in values)]


def roots_above(polynomial: list[int], x: int) -> int:
    """How many roots of a polynomial with only real roots exceed ``x``, repeated ones counted each time."""
    c, signs = list(polynomial), []
    for last in range(len(c) - 1, -1, -1):
        for i in range(1, last + 1):
            c[i] += c[i - 1] * x
        if c[last]:
            signs.append(c[last] > 0)
    return sum(a != b for a, b in zip(signs, signs[1:]))


def _halve(low: int, high: int, is_above) -> int:
    """The least whole number in ``(low, high]`` that no root of the wanted rank exceeds."""
    while high - low > 1:
        middle = (low + high) // 2
        if is_above(middle):
            low = middle
        else:
            high = middle
    return high


def root_of_rank(polynomial: list[int], rank: int, bits: int = BITS) -> tuple[int, int, int]:
    """The ``rank``-th largest root times ``2 ** bits``, rounded up, with its place among equals and their number."""
    unit = _halve(-1, max(-polynomial[1], 0) + 1, lambda x: roots_above(polynomial, x) >= rank)  # their sum is no less
    scaled = [c << (bits * i) for i, c in enumerate(polynomial)]
    low, high = (unit - 1) << bits, unit << bits
    if roots_above(polynomial, unit - 1) - roots_above(polynomial, unit) == 1:
        # one root left: the polynomial changes its sign there
        def below_root(x: int) -> bool:
            value = 0
            for c in scaled:
                value = value * x + c
            return value != 0 and (value < 0) == (rank % 2 == 1)

        return _halve(low, high, below_root), 0, 1
    high = _halve(low, high, lambda x: roots_above(scaled, x) >= rank)
    # roots within a few units of the last place count as one
    above, with_it = roots_above(scaled, high + 2), roots_above(scaled, high - 4)
    return high, rank - above - 1, with_it - above


def _solve(M: np.ndarray, B: np.ndarray, bits: int) -> np.ndarray:
    """``X`` with ``M X = B`` in fixed point, by elimination with row exchanges."""
    M, B = M.copy(), B.copy()
    d = len(M)
    for k in range(d):
        pivot = k + max(range(d - k), key=lambda i: abs(M[k + i, k]))
        M[[k, pivot]], B[[k, pivot]] = M[[pivot, k]], B[[pivot, k]]
        if M[k, k] == 0:
            M[k, k] = 1  # singular to the last bit: any tiny number finds the null-space
        factors = (M[k + 1:, k] << bits) // M[k, k]
        M[k + 1:, k:] -= (factors[:, None] * M[k, k:][None, :]) >> bits
        B[k + 1:] -= (factors[:, None] * B[k][None, :]) >> bits
    X = np.zeros_like(B)
    for k in range(d - 1, -1, -1):
        rest = B[k] - ((M[k, k + 1:, None] * X[k + 1:]).sum(axis=0) >> bits if k < d - 1 else 0)
        X[k] = (rest << bits) // M[k, k]
    return X


def _orthonormal(X: np.ndarray, bits: int) -> np.ndarray:
    """The columns made orthogonal and of unit length, in fixed point."""
    columns: list[np.ndarray] = []
    for x in X.T:
        x = x >> max(max(abs(int(v)) for v in x).bit_length() - bits, 0)
        for _ in range(2):
            for c in columns:
                x = x - ((c * (int((c * x).sum()) >> bits)) >> bits)
        length = isqrt(int((x * x).sum()))
        columns.append(np.array([(int(v) << bits) // max(length, 1) for v in x], dtype=object))
    return np.stack(columns, axis=1)


def null_space(matrix: np.ndarray, root: int, size: int, root_bits: int = BITS, bits: int = WORK_BITS) -> np.ndarray:
    """``size`` orthonormal vectors that the matrix stretches by ``root / 2 ** root_bits``, one per column."""
    d = len(matrix)
    M = np.array([[int(v) << bits for v in row] for row in matrix], dtype=object)
    M[np.arange(d), np.arange(d)] -= root << (bits - root_bits)
    start = np.random.default_rng(0).integers(-1 << 30, 1 << 30, (d, size))
    X = _orthonormal(np.array([[int(v) << (bits - 30) for v in row] for row in start], dtype=object), bits)
    for _ in range(3):
        X = _orthonormal(_solve(M, X, bits), bits)
    return np.array([[int(v) / (1 << bits) for v in row] for row in X], dtype=float)
