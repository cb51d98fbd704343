"""Text corpus preprocessing for language model training.

Each top-level module implements one operator. ``common`` contains shared Spark transformations, and
``kernels`` contains the array routines that tasks apply to each batch of rows. Nothing else in
Fareword depends on this package.
"""
