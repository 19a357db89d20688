"""Personalized recommendations based on investor questionnaires and feedback events."""
