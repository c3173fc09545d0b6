"""Network settings of the study's configurations, and the mapping from a
``model_configs`` row to trainer settings.

Settings per configuration name (hidden layers, L2, epochs, batch, stopping):

* ``net16``: one ReLU layer of 16, L2 1e-4 (per batch), at most 400 epochs,
  batch 200, stop when the training loss stalls (tol 1e-4, 10 epochs).
* ``net32_16_l2`` and its weighted / tuned-threshold variants: layers 32 and
  16, L2 1e-2 (per batch), at most 600 epochs, batch 200, stop after 20
  epochs without better accuracy on 15 % of the training rows, keep the best.
* ``net32_16_drop`` (and ``_bal``): layers 32 and 16 with dropout 0.3 and
  0.2, L2 1e-3 on hidden kernels, at most 400 epochs, batch 32, stop after 20
  epochs without lower validation loss, keep the best.
* The plain network: one ReLU layer of 16, batch 32, all of its 200 epochs; no
  penalty, dropout or stopping.
"""

from __future__ import annotations

from prognos.models.mlp import NetworkConfig

BASELINE = NetworkConfig(hidden=(16,), l2=1e-4, l2_style="per_batch", max_epochs=400,
                         batch_size=200, monitor="loss", patience=10, tol=1e-4)

DEEP_L2 = NetworkConfig(hidden=(32, 16), l2=1e-2, l2_style="per_batch", max_epochs=600,
                        batch_size=200, monitor="val_accuracy", patience=20)

DROPOUT = NetworkConfig(hidden=(32, 16), l2=1e-3, l2_style="hidden_kernels", dropout=(0.3, 0.2),
                        max_epochs=400, batch_size=32, monitor="val_loss", patience=20)

PLAIN = NetworkConfig(hidden=(16,), l2=0.0, max_epochs=200, batch_size=32, monitor=None)

# Share of the training rows held aside for accuracy-based early stopping.
EARLY_STOP_FRACTION = 0.15


def network_config(row) -> NetworkConfig:
    """Trainer settings for a ``model_configs`` row of family ``mlp``.

    Dropout networks use batch 32, the hidden-kernel L2 convention and stop on
    validation loss; the others use batch 200 and the per-batch L2 convention,
    stopping on held-aside accuracy when ``early_stopping`` is set, else on
    the training loss.
    """
    hidden = tuple(int(h) for h in (row.hidden_layers or [16]))
    dropout = tuple(float(d) for d in (row.dropout or []))
    patience = int(row.patience) if row.patience else 20
    max_epochs = int(row.max_epochs) if row.max_epochs else 400
    l2 = float(row.l2) if row.l2 is not None else 0.0
    if dropout:
        return NetworkConfig(hidden=hidden, l2=l2, l2_style="hidden_kernels", dropout=dropout,
                             max_epochs=max_epochs, batch_size=32, monitor="val_loss",
                             patience=patience, learning_rate=row.learning_rate or 1e-3)
    if row.early_stopping:
        return NetworkConfig(hidden=hidden, l2=l2, l2_style="per_batch", max_epochs=max_epochs,
                             batch_size=200, monitor="val_accuracy", patience=patience,
                             learning_rate=row.learning_rate or 1e-3)
    return NetworkConfig(hidden=hidden, l2=l2, l2_style="per_batch", max_epochs=max_epochs,
                         batch_size=200, monitor="loss", patience=10, tol=1e-4,
                         learning_rate=row.learning_rate or 1e-3)
