"""User profiles: labels, device histories, age scores, learned labels and identities."""
