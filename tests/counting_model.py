"""A made-up network for tests: it logs every load and every call with the worker's pid."""

import os
import tempfile

import numpy as np

LOG = os.path.join(tempfile.gettempdir(), "vistaflow-model-calls.log")


def make():
    with open(LOG, "a") as fh:
        fh.write(f"load {os.getpid()}\n")

    def run(batch):
        with open(LOG, "a") as fh:
            fh.write(f"call {os.getpid()} {len(batch)}\n")
        return np.ones((len(batch), 4), np.float32)

    return run
