"""Training sequence packing: `cutting_stock` builds a plan from a length histogram, and `sequences` applies it."""
