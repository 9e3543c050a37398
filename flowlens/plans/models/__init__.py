"""Models trained on task history to predict the SLA breach risk, duration and likely owner of new tasks."""
