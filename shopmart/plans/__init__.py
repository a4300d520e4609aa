"""Runnable plans: each public function takes a session and the folder of raw tables and
returns a DataFrame; the jobs module chains them into the gated run."""
