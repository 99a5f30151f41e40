"""Match models, weights and rules learned from review labels and known voter ids."""
