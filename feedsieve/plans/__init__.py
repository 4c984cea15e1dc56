"""Pipeline jobs that turn raw deliveries into stored rows, metrics, reports and alerts."""
