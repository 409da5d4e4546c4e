"""Models trained on rental history. Each trains only on data from before its cutoff date."""
