"""A small causal self-attention network in NumPy, with backpropagation and an Adam optimizer.

One attention head with a learned relative position bias feeds one feed-forward layer, both with residual
connections. A window holds two blocks of tokens. Only the second is predicted and the first is its context, so
windows with a stride of one block predict every token once, each with at least one block of preceding context.
"""

from __future__ import annotations

import math
from collections.abc import Iterable
from dataclasses import dataclass
from itertools import accumulate, pairwise

import numpy as np
from numpy.lib.introspect import opt_func_info

# Base-2 logits up to this magnitude are safe to exponentiate, which avoids the slow per-row max subtraction.
_SAFE_LOGIT = 40.0
# Windows per scoring batch: enough to amortize NumPy call overhead while keeping activations in the CPU cache.
_CACHED_WINDOWS = 128
# Inverse square root learning rate decay starts after this many steps, so long runs stay close enough to average.
_CONSTANT_LR_STEPS = 500

Tensors = dict[str, np.ndarray]


@dataclass(frozen=True)
class NetworkConfig:
    """Network dimensions: vocabulary size (``inputs``), embedding ``width``, output ``classes`` and ``block`` size."""

    inputs: int = 4096
    width: int = 16
    classes: int = 64
    block: int = 16

    def tensors(self) -> dict[str, tuple[int, ...]]:
        projection_shape = (self.width, self.width)
        hidden_dim = 2 * self.width
        return {
            "embedding": (self.inputs, self.width),
            "query": projection_shape,
            "key": projection_shape,
            "value": projection_shape,
            "distance": (2 * self.block,),
            "widen": (self.width, hidden_dim),
            "narrow": (hidden_dim, self.width),
            "output": (self.width, self.classes),
            "prior": (self.classes,),
        }


class AttentionNetwork:
    """Single-head attention network whose tensors are views into one flat ``parameters`` vector."""

    def __init__(self, config: NetworkConfig, parameters: np.ndarray):
        self.shape, self.parameters = config, parameters
        lags = (
            config.block
            + np.arange(config.block)[:, None]
            - np.arange(2 * config.block)
        )
        self._visible = lags >= 0
        self._lags = np.maximum(lags, 0)
        # Scatter-add cost is per element, so pack adjacent embedding values into one complex number when possible.
        pack_size = 2 - config.width % 2
        self._cell_type = (
            np.result_type(parameters, 1j) if pack_size == 2 else parameters.dtype
        )
        self._cells = np.arange(config.inputs * config.width // pack_size).reshape(
            config.inputs, -1
        )
        spans = pairwise(
            accumulate(map(math.prod, config.tensors().values()), initial=0)
        )
        self._layout = [
            (name, slice(*span), dims)
            for (name, dims), span in zip(config.tensors().items(), spans)
        ]
        self._by_polynomial = parameters.dtype == np.float32 and not _has_simd_exp2()

    def __reduce__(self) -> tuple:
        """Rerun the constructor when unpickling, so each machine selects its own exp2 implementation."""
        return AttentionNetwork, (self.shape, self.parameters)

    @classmethod
    def untrained(
        cls, config: NetworkConfig, class_priors: np.ndarray, seed: int
    ) -> AttentionNetwork:
        """Create a randomly initialized network whose initial predictions equal ``class_priors``."""
        size = sum(map(math.prod, config.tensors().values()))
        network = cls(
            config,
            np.random.default_rng(seed)
            .normal(0, 0.6 / config.width**0.5, size)
            .astype(np.float32),
        )
        tensors = network.tensors(network.parameters)
        tensors["distance"][:] = -np.log1p(np.abs(np.arange(2 * config.block) - 1))
        tensors["output"][:] = 0
        tensors["prior"][:] = np.log(class_priors + 1e-12)
        return network

    def tensors(self, flat: np.ndarray) -> Tensors:
        """Return named tensor views into a flat vector with the same layout as the parameters."""
        return {name: flat[span].reshape(dims) for name, span, dims in self._layout}

    def log_probabilities(
        self,
        windows: np.ndarray,
        targets: np.ndarray,
        batch_size: int = _CACHED_WINDOWS,
    ) -> np.ndarray:
        """Return the natural log probability of each target class, conditioned on its window up to that position."""
        tensors = self._prepared()
        result = np.empty(targets.shape, self.parameters.dtype)
        row_starts = (
            np.arange(batch_size * self.shape.block).reshape(batch_size, -1)
            * self.shape.classes
        )
        # The weights are fixed during inference, so precompute each token's query vector.
        queries = tensors["embedding"] @ tensors["affinity_bits"]
        for start in range(0, len(windows), batch_size):
            inputs = windows[start : start + batch_size]
            labels = targets[start : start + batch_size]
            exp_logits = self._forward(
                tensors, inputs, queries.take(inputs[:, self.shape.block :], axis=0)
            )["lifts"]
            normalizers = (exp_logits @ tensors["prior_odds"]).reshape(labels.shape)
            result[start : start + batch_size] = (
                exp_logits.take(row_starts[: len(labels)] + labels) / normalizers
            )
        return np.log(result) + tensors["prior"].take(targets)

    def gradient(
        self, windows: np.ndarray, targets: np.ndarray, loss_mask: np.ndarray
    ) -> np.ndarray:
        """Return the gradient of the mean negative log-likelihood of the targets selected by ``loss_mask``."""
        tensors = self._prepared()
        flat = np.zeros_like(self.parameters)
        grads = self.tensors(flat)
        loss_weights = loss_mask.astype(flat.dtype) / max(
            int(np.count_nonzero(loss_mask)), 1
        )
        # Multiplying by small matrices is much faster when their transposes are copied up front.
        transposed = {
            name: tensors[name].T.copy()
            for name in ("affinity", "value", "widen", "narrow")
        }
        transposed["output"] = (tensors["output"] * tensors["prior_odds"]).T.copy()
        cache = tensors | self._forward(tensors, windows)
        grad_attn_out = self._back_from_classes(
            cache, transposed, grads, targets, loss_weights
        )
        grad_tokens = self._back_through_attention(
            cache, transposed, grads, grad_attn_out
        )
        packed_grad = grads["embedding"].ravel().view(self._cell_type)
        np.add.at(
            packed_grad,
            self._cells.take(windows, axis=0).ravel(),
            grad_tokens.ravel().view(self._cell_type),
        )
        return flat

    def trained(
        self, batches: Iterable[tuple[np.ndarray, ...]], lr: float
    ) -> tuple[AttentionNetwork, int]:
        """Return a copy trained with one Adam step per batch of :meth:`gradient` arguments, and the step count."""
        network = AttentionNetwork(self.shape, self.parameters.copy())
        steps = 0
        # These decayed sums are 10x and 100x Adam's first and second moments; the factors cancel in the update.
        grad_sum, grad_sq_sum = np.zeros(
            (2, len(self.parameters)), self.parameters.dtype
        )
        for steps, batch in enumerate(batches, 1):
            update = network.gradient(*batch)
            # The epsilon terms keep the sums for unused embeddings away from zero and slow subnormal floats.
            update += 1e-15
            grad_sum *= 0.9
            grad_sum += update
            grad_sq_sum *= 0.99
            grad_sq_sum += np.square(update, out=update)
            np.sqrt(grad_sq_sum, out=update)
            update += 1e-5
            np.divide(grad_sum, update, out=update)
            update *= (
                lr
                * ((1 - 0.99**steps) * min(1, _CONSTANT_LR_STEPS / steps)) ** 0.5
                / (1 - 0.9**steps)
            )
            network.parameters -= update
        return network, steps

    def _prepared(self) -> Tensors:
        """Return the parameter tensors and derived values. With one head, the query and key matrices can be fused."""
        tensors = self.tensors(self.parameters)
        query_key = tensors["query"] @ tensors["key"].T / self.shape.width**0.5
        return tensors | {
            "affinity": query_key,
            "affinity_bits": query_key / math.log(2),
            "output_bits": tensors["output"] / math.log(2),
            "mask": np.exp(tensors["distance"])[self._lags] * self._visible,
            "prior_odds": np.exp(tensors["prior"]),
        }

    def _forward(
        self, tensors: Tensors, windows: np.ndarray, queries: np.ndarray | None = None
    ) -> Tensors:
        """Return all forward-pass activations, including ``lifts``: exponentiated logits that scale the class priors."""
        block, width = self.shape.block, self.shape.width
        tokens = tensors["embedding"].take(windows, axis=0)
        current = tokens[:, block:].reshape(-1, width)
        if queries is None:
            queries = (current @ tensors["affinity_bits"]).reshape(-1, block, width)
        keys = np.ascontiguousarray(tokens.mT)
        weights = self._odds(queries @ keys, self._visible)
        weights *= tensors["mask"]
        normalizers = (
            _row_sums(weights.reshape(-1, 2 * block)).repeat(width).reshape(-1, width)
        )
        context = (weights @ tokens).reshape(-1, width)
        context /= normalizers
        attn_out = context @ tensors["value"]
        attn_out += current
        hidden = attn_out @ tensors["widen"]
        np.maximum(hidden, np.zeros(hidden.shape, hidden.dtype), out=hidden)
        ffn_out = hidden @ tensors["narrow"]
        ffn_out += attn_out
        attn_cache = {
            "tokens": tokens,
            "keys": keys,
            "probes": queries,
            "weights": weights,
            "totals": normalizers,
        }
        activations = {
            "current": current,
            "read": context,
            "mixed": attn_out,
            "hidden": hidden,
            "final": ffn_out,
        }
        return {
            **attn_cache,
            **activations,
            "lifts": self._odds(ffn_out @ tensors["output_bits"]),
        }

    @staticmethod
    def _back_from_classes(
        cache: Tensors,
        transposed: Tensors,
        grads: Tensors,
        targets: np.ndarray,
        loss_weights: np.ndarray,
    ) -> np.ndarray:
        """Accumulate the output and feed-forward layer gradients, and return the gradient of the feed-forward input.

        The logit gradient is ``errors`` times a per-token and a per-class factor. Both factors are cheaper to apply
        to the smaller adjacent matrices.
        """
        errors = cache["lifts"]
        prior_odds = cache["prior_odds"]
        targets = targets.ravel()
        normalizers = errors @ prior_odds
        errors.ravel()[
            np.arange(0, errors.size, len(prior_odds)) + targets
        ] -= normalizers / prior_odds.take(targets)
        scales = loss_weights.ravel() / normalizers
        grads["prior"] += scales @ errors * prior_odds
        scales = scales.repeat(cache["final"].shape[1]).reshape(cache["final"].shape)
        grads["output"] += (cache["final"] * scales).T @ errors * prior_odds
        grad_residual = errors @ transposed["output"]
        grad_residual *= scales
        grad_hidden = grad_residual @ transposed["narrow"]
        grad_hidden *= cache["hidden"] > 0
        grads["narrow"] += cache["hidden"].T @ grad_residual
        grads["widen"] += cache["mixed"].T @ grad_hidden
        grad_residual += grad_hidden @ transposed["widen"]
        return grad_residual

    def _back_through_attention(
        self,
        cache: Tensors,
        transposed: Tensors,
        grads: Tensors,
        grad_attn_out: np.ndarray,
    ) -> np.ndarray:
        """Accumulate the attention layer gradients, and return the gradient of each window's embeddings."""
        block, width = self.shape.block, self.shape.width
        grads["value"] += cache["read"].T @ grad_attn_out
        grad_context = grad_attn_out @ transposed["value"]
        grad_context /= cache["totals"]
        mean_grad = np.einsum("ij,ij->i", grad_context, cache["read"])
        grad_context = grad_context.reshape(-1, block, width)
        grad_scores = grad_context @ cache["keys"]
        grad_scores -= mean_grad.repeat(2 * block).reshape(grad_scores.shape)
        grad_scores *= cache["weights"]
        np.add.at(
            grads["distance"], self._lags.ravel(), grad_scores.sum(axis=0).ravel()
        )
        grad_queries = (grad_scores @ cache["tokens"]).reshape(-1, width)
        grad_query_key = cache["current"].T @ grad_queries / width**0.5
        grads["query"] += grad_query_key @ cache["key"]
        grads["key"] += grad_query_key.T @ cache["query"]
        grad_attn_out += grad_queries @ transposed["affinity"]
        # Each token is both a value and a key; a single matmul sums both gradient contributions.
        coefficients = np.hstack([cache["weights"], grad_scores])
        grad_tokens = coefficients.mT @ np.hstack(
            [grad_context, cache["probes"] * math.log(2)]
        )
        grad_tokens[:, block:] += grad_attn_out.reshape(-1, block, width)
        return grad_tokens

    def _odds(self, logits: np.ndarray, mask: np.ndarray | bool = True) -> np.ndarray:
        """Return exp2 of the logits where ``mask`` is true, up to a per-row factor. Its first column must be true."""
        unsafe = logits[..., 0] < -_SAFE_LOGIT
        if logits.max() > _SAFE_LOGIT:
            unsafe.flat[np.flatnonzero(logits > _SAFE_LOGIT) // logits.shape[-1]] = True
        if unsafe.any():
            rows = np.where(
                np.broadcast_to(mask, logits.shape)[unsafe], logits[unsafe], -np.inf
            )
            logits[unsafe] = np.maximum(
                rows - rows.max(axis=1, keepdims=True), -2 * _SAFE_LOGIT
            )
        if logits.min() < -2 * _SAFE_LOGIT:
            logits.flat[np.flatnonzero(logits < -2 * _SAFE_LOGIT)] = -2 * _SAFE_LOGIT
        return (
            _polynomial_exp2(logits)
            if self._by_polynomial
            else np.exp2(logits, out=logits)
        )


def _has_simd_exp2() -> bool:
    """Return whether NumPy has a SIMD float32 exp2 kernel for this CPU."""
    kernels = opt_func_info("^exp2$", "float32").get("exp2", {}).values()
    return any(not kernel["current"].startswith("baseline") for kernel in kernels)


def _polynomial_exp2(exponents: np.ndarray) -> np.ndarray:
    """Approximate exp2 in place, up to a constant factor, for float32 ``exponents`` from -80 to 80.

    The nearest integer is written directly into the float's exponent bits, and exp2 of the remainder is a cubic
    polynomial squared twice. The relative error is below 3e-6, comparable to the effect of one ULP in a logit of 40.
    """
    # Adding this rounds to an integer in the low mantissa bits and applies the exponent bias, minus 41 to offset
    # the polynomial's scale.
    rounding_bias = 1.5 * 2**23 + 127 - 41
    int_part = exponents + rounding_bias
    factor = int_part - (rounding_bias + 4)
    exponents -= factor
    np.square(exponents, out=factor)
    factor += 108.645583
    exponents += 5.1655859
    exponents *= factor
    np.square(exponents, out=exponents)
    np.square(exponents, out=exponents)
    bits = int_part.view(np.int32)
    bits <<= 23
    exponents *= int_part
    return exponents


def _row_sums(matrix: np.ndarray) -> np.ndarray:
    return matrix @ np.ones(matrix.shape[1], matrix.dtype)
