"""Reports on traffic, 5G adoption, rollout and network load."""
