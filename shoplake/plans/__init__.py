"""Multi-step jobs that write tables: API loads, gold batch, lake metrics, marts, full refresh."""
