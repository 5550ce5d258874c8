"""Uplift analysis of the randomized email experiment: estimates how treatment changes customer behaviour."""
