"""Planar homographies: least-squares fitting kernel and column-wise projection.

A model ``h`` is a row-major 3x3 matrix (``array<double>`` of 9, last entry 1) mapping
world (easting, northing, 1) to pixels. Fitting runs once per camera inside a Spark task:
a normalised direct linear transform (Hartley, 1997) gives the start, then
Levenberg-Marquardt (Marquardt, 1963) minimises the summed squared pixel distance over
all control pairs. Applying a model is plain column arithmetic, so projecting a large
table stays in whole-stage code generation.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

STATUS_OK = "ok"
STATUS_TOO_FEW = "too_few_points"
STATUS_DEGENERATE = "degenerate"
MIN_POINTS = 4
# Relative singular-value floor below which normalised points count as collinear.
COLLINEAR_RTOL = 1e-9


def _normaliser(pts: np.ndarray) -> np.ndarray:
    """Similarity moving the centroid to 0 and the mean distance to sqrt(2).

    The scale is rounded to a power of two, so scaling and unscaling are exact and the
    centroid can be recovered exactly from the matrix.
    """
    c = pts.mean(axis=0)
    d = np.sqrt(((pts - c) ** 2).sum(axis=1)).mean()
    s = 2.0 ** np.round(np.log2(np.sqrt(2) / d)) if d > 0 else 1.0
    return np.array([[s, 0, -s * c[0]], [0, s, -s * c[1]], [0, 0, 1.0]])


def _apply(T: np.ndarray, pts: np.ndarray) -> np.ndarray:
    """Apply a normaliser as (pts - centroid) * scale: subtracting first is exact for
    nearby values, whereas scale * pts - scale * centroid cancels digits at map magnitudes."""
    scale = T[0, 0]
    centroid = -T[:2, 2] / scale
    return (pts - centroid) * scale


def _collinear(pts_n: np.ndarray) -> bool:
    centred = pts_n - pts_n.mean(axis=0)
    s = np.linalg.svd(centred, compute_uv=False)
    return s[0] == 0 or s[-1] / s[0] < COLLINEAR_RTOL


def _project(hn: np.ndarray, w: np.ndarray):
    H = hn.reshape(3, 3)
    num = w @ H[:2, :2].T + H[:2, 2]
    den = w @ H[2, :2] + H[2, 2]
    return num / den[:, None], num, den


def _linear_start(A: np.ndarray, w: np.ndarray) -> np.ndarray:
    """A model that solves ``A h = 0`` best.

    Four pairs with three on a line leave several models equally good. Of these, the one
    farthest from singular is taken, with the control points well away from its horizon.
    """
    _, sv, vt = np.linalg.svd(A)
    if sv[7] > COLLINEAR_RTOL * sv[0]:
        return vt[-1]
    free = vt[int((sv[:8] > COLLINEAR_RTOL * sv[0]).sum()):]
    turns = np.linspace(0, np.pi, 37)[:-1]
    options = [np.cos(t) * free[-1] + np.sin(t) * other for other in free[:-1] for t in turns]

    def soundness(h):
        s = np.linalg.svd(h.reshape(3, 3), compute_uv=False)
        den = w @ h[6:8] + h[8]
        return min(s[-1] / s[0], np.abs(den).min() / np.abs(den).max()) if abs(den.sum()) >= np.abs(den).sum() * 0.999 else -1

    return max(options, key=soundness)


def _refine(hn: np.ndarray, w: np.ndarray, p: np.ndarray, iters: int = 200) -> np.ndarray:
    """Levenberg-Marquardt on the 8 free entries (entry 9 fixed at its DLT value)."""
    h = hn.copy()

    def residual(hv):
        proj, _, _ = _project(hv, w)
        return (proj - p).ravel()

    r = residual(h)
    cost = r @ r
    lam = 1e-3
    free = np.arange(8)
    for _ in range(iters):
        proj, num, den = _project(h, w)
        n = len(w)
        J = np.zeros((2 * n, 8))
        ex, ey = w[:, 0], w[:, 1]
        inv = 1.0 / den
        for k, (a, b) in enumerate(((ex, 0), (ey, 1), (np.ones(n), 2))):
            J[0::2, k] = a * inv
            J[1::2, 3 + k] = a * inv
        J[0::2, 6] = -proj[:, 0] * ex * inv
        J[0::2, 7] = -proj[:, 0] * ey * inv
        J[1::2, 6] = -proj[:, 1] * ex * inv
        J[1::2, 7] = -proj[:, 1] * ey * inv
        g = J.T @ r
        A = J.T @ J
        improved = False
        for _ in range(20):
            try:
                step = np.linalg.solve(A + lam * np.diag(np.diag(A) + 1e-12), -g)
            except np.linalg.LinAlgError:
                lam *= 10
                continue
            cand = h.copy()
            cand[free] += step
            rc = residual(cand)
            cc = rc @ rc
            if np.isfinite(cc) and cc <= cost:
                rel = (cost - cc) / max(cost, 1e-300)
                h, r, cost = cand, rc, cc
                lam = max(lam / 10, 1e-15)
                improved = True
                break
            lam *= 10
        if not improved or rel < 1e-15 or np.linalg.norm(step) < 1e-15 * (np.linalg.norm(h) + 1e-15):
            break
    return h


def _local_apply(H: np.ndarray, x: np.ndarray, y: np.ndarray):
    """(x, y, 1) through H divided by the third component, in the same operation order
    as :func:`apply_homography`, so NumPy and Spark agree to the last bit."""
    u = H[0, 0] * x + H[0, 1] * y + H[0, 2]
    v = H[1, 0] * x + H[1, 1] * y + H[1, 2]
    w = H[2, 0] * x + H[2, 1] * y + H[2, 2]
    return u / w, v / w


def fit_homography(world: np.ndarray, pix: np.ndarray):
    """Fit the world->pixel homography of one camera.

    Returns a dict with ``status`` and, when ok: ``h`` (raw map coordinates, last entry
    1), ``origin`` (the control points' centroid), ``h_local`` and ``hinv_local`` (the
    model and its inverse for coordinates relative to ``origin``), and ``rmse_px``.
    Working relative to the centroid keeps map coordinates of millions of metres from
    cancelling digits; the local matrices are what projections use.
    """
    world = np.asarray(world, dtype=np.float64).reshape(-1, 2)
    pix = np.asarray(pix, dtype=np.float64).reshape(-1, 2)
    if len(world) < MIN_POINTS:
        return {"status": STATUS_TOO_FEW}
    Tw, Tp = _normaliser(world), _normaliser(pix)
    wn, pn = _apply(Tw, world), _apply(Tp, pix)
    if _collinear(wn) or _collinear(pn):
        return {"status": STATUS_DEGENERATE}
    rows = []
    for (x, y), (u, v) in zip(wn, pn):
        rows.append([x, y, 1, 0, 0, 0, -u * x, -u * y, -u])
        rows.append([0, 0, 0, x, y, 1, -v * x, -v * y, -v])
    hn = _linear_start(np.asarray(rows), wn)
    if abs(hn[8]) < 1e-12 * np.abs(hn).max():
        return {"status": STATUS_DEGENERATE}
    hn = _refine(hn / hn[8], wn, pn)
    proj, _, _ = _project(hn, wn)
    if not np.all(np.isfinite(proj)):
        return {"status": STATUS_DEGENERATE}
    # Tw = S . T(-centroid): local coordinates are world - centroid, scaled by s in wn.
    s = Tw[0, 0]
    origin = world.mean(axis=0)
    H_local = np.linalg.inv(Tp) @ hn.reshape(3, 3) @ np.diag([s, s, 1.0])
    H_local = H_local / H_local[2, 2]
    Hinv_local = np.linalg.inv(H_local)
    shift = np.array([[1.0, 0, -origin[0]], [0, 1.0, -origin[1]], [0, 0, 1.0]])
    H = H_local @ shift
    if H[2, 2] == 0 or not np.all(np.isfinite(H)) or not np.all(np.isfinite(Hinv_local)):
        return {"status": STATUS_DEGENERATE}
    H = H / H[2, 2]
    lx, ly = world[:, 0] - origin[0], world[:, 1] - origin[1]
    u, v = _local_apply(H_local, lx, ly)
    rmse = float(np.sqrt(((u - pix[:, 0]) ** 2 + (v - pix[:, 1]) ** 2).mean()))
    return {
        "status": STATUS_OK, "h": [float(x) for x in H.ravel()], "rmse_px": rmse,
        "origin": [float(origin[0]), float(origin[1])],
        "h_local": [float(x) for x in H_local.ravel()],
        "hinv_local": [float(x) for x in Hinv_local.ravel()],
    }


def adjugate(h: Column | str) -> Column:
    """Adjugate of a row-major 3x3 ``array<double>``: a non-zero multiple of its inverse.

    Using the adjugate avoids dividing by the determinant, which is tiny for healthy
    models at map magnitudes and so says nothing about singularity.
    """
    m = F.col(h) if isinstance(h, str) else h
    a, b, c, d, e, f, g, hh, i = (m[k] for k in range(9))
    return F.when(m.isNotNull(), F.array(
        e * i - f * hh, c * hh - b * i, b * f - c * e,
        f * g - d * i, a * i - c * g, c * d - a * f,
        d * hh - e * g, b * g - a * hh, a * e - b * d,
    ))


def apply_homography(m: Column | str, x: Column | str, y: Column | str) -> tuple[Column, Column]:
    """Map (x, y, 1) through a 3x3 matrix and divide by the third component.

    Returns two columns; both are NULL for a NULL matrix or coordinate, or when the
    third component is 0.
    """
    mm = F.col(m) if isinstance(m, str) else m
    xx = F.col(x) if isinstance(x, str) else x
    yy = F.col(y) if isinstance(y, str) else y
    u = mm[0] * xx + mm[1] * yy + mm[2]
    v = mm[3] * xx + mm[4] * yy + mm[5]
    w = mm[6] * xx + mm[7] * yy + mm[8]
    return F.try_divide(u, w), F.try_divide(v, w)


def apply_local(m: Column | str, origin_in: Column | None, origin_out: Column | None,
                x: Column | str, y: Column | str) -> tuple[Column, Column]:
    """Apply a matrix that works relative to origins: subtract ``origin_in`` from (x, y)
    first and add ``origin_out`` to the result (either may be None)."""
    xx = F.col(x) if isinstance(x, str) else x
    yy = F.col(y) if isinstance(y, str) else y
    if origin_in is not None:
        xx, yy = xx - origin_in[0], yy - origin_in[1]
    u, v = apply_homography(m, xx, yy)
    if origin_out is not None:
        u, v = origin_out[0] + u, origin_out[1] + v
    return u, v


def project_point(m: Column, v: Column, origin_in: Column | None = None,
                  origin_out: Column | None = None) -> Column:
    """Project one ``struct<x,y>`` vertex; NULL vertex, coordinate or horizon gives NULL."""
    px, py = apply_local(m, origin_in, origin_out, v["x"], v["y"])
    return F.when(v.isNotNull() & px.isNotNull() & py.isNotNull(),
                  F.struct(px.alias("x"), py.alias("y")))
